"""Each job that has result SQL returns what the SQL returns in DuckDB."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duckdb_rows

from tabulon.plans import cars, flowers, fuel, hr, landed_files, landing, makes
from tabulon.plans.sql import result_queries, result_sql

PLANS = (hr, fuel, flowers, cars, landing, landed_files, makes)
NAMES = sorted(result_queries())


def job(name: str):
    for module in PLANS:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_sql_file_names_a_job():
    assert NAMES, "no result SQL found"
    for name in NAMES:
        job(name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql(spark, tables, name):
    cols, expected = duckdb_rows(tables, result_sql(name))
    df = job(name)(spark, tables)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, rel=1e-7)
