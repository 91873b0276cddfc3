"""Deterministic per-row pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def unit_interval_hash(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the given columns.

    It comes from the 64-bit xxHash of the seed and the key, keeping the top
    53 bits so that every value is an exact double. Because it is a pure
    function of the row's key, a split made with it does not change with
    partitioning, task retries or executor loss, unlike ``randomSplit``.
    """
    if not cols:
        raise ValueError("unit_interval_hash needs at least one key column")
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
