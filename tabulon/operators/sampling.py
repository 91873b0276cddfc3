"""Random splits of a table into disjoint parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.hashing import unit_interval_hash


def _cuts(weights: Sequence[float]) -> list[float]:
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError(f"weights must be non-negative with a positive sum: {weights}")
    total = float(sum(weights))
    acc, cuts = 0.0, []
    for w in weights[:-1]:
        acc += w / total
        cuts.append(acc)
    return cuts


def part_column(
    weights: Sequence[float],
    names: Sequence[str],
    key: Sequence[str],
    seed: int = 1,
) -> Column:
    """The part name of each row, drawn independently per row.

    A row's draw is a hash of ``seed`` and its ``key`` columns, cut at the
    normalised cumulative weights, so a row lands in part ``i`` with
    probability ``weights[i] / sum(weights)``. The draw depends only on the
    key: the split is the same for any partitioning, retry or rerun.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight is needed")
    u = unit_interval_hash(seed, *key)
    expr = None
    for cut, name in zip(_cuts(weights), names[:-1], strict=False):
        expr = F.when(u < F.lit(cut), F.lit(name)) if expr is None else expr.when(u < F.lit(cut), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def assign_parts(
    df: DataFrame,
    weights: Sequence[float],
    names: Sequence[str],
    key: Sequence[str],
    seed: int = 1,
    name: str = "part",
) -> DataFrame:
    """Adds column ``name`` holding the part of every row (see ``part_column``)."""
    return df.withColumn(name, part_column(weights, names, key, seed))


def train_test_split(
    df: DataFrame,
    weights: Sequence[float],
    seed: int | None = None,
    key: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Splits rows into disjoint random parts with the given weights.

    With ``key`` the draw is the keyed hash above (seed 1 by default), which
    is repeatable. Without it, ``randomSplit`` is used, whose result depends
    on partitioning.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [f"p{i}" for i in range(len(weights))]
    tagged = assign_parts(df, weights, names, key, 1 if seed is None else seed, "_part")
    return [tagged.filter(F.col("_part") == n).drop("_part") for n in names]
