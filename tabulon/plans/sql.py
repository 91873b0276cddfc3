"""Result SQL for the jobs whose result can be stated in SQL.

Each ``.sql`` file in this folder is DuckDB SQL over the landed tables,
registered as views under their table names, and computes what the job of
the same name returns. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The result SQL of the job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def result_queries() -> dict[str, str]:
    """Every job that has result SQL, by job name."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
