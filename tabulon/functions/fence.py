"""Computing expensive columns once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, passed through a one-element generator.

    Catalyst pushes a filter below the projection that computes its inputs
    and copies the projected expressions into the condition, so a parsed
    column used by a filter and by the output would be computed twice. An
    expression is never moved from below a generator into a filter above
    it, so after this step every column is computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
