"""Relational operators: projection, filters on text-held numbers, joins,
grouped counts and aggregates, and row limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.parsing import decimal_number


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps the named columns in the given order; duplicate rows stay."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value: float) -> DataFrame:
    """Keeps rows whose text column, read as a decimal number, equals ``value``.

    Text that is not a number (and NULL) never matches.
    """
    return df.filter(decimal_number(col) == F.lit(float(value)))


def filter_greater_than(df: DataFrame, col: str, value: float) -> DataFrame:
    """Keeps rows whose text column, read as a decimal number, exceeds ``value``."""
    return df.filter(decimal_number(col) > F.lit(float(value)))


def inner_equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    prefix: str = "right_",
) -> DataFrame:
    """Inner join on ``left[left_key] == right[right_key]``, keeping all columns.

    Keys are compared exactly as stored. Rows with a NULL or unmatched key are
    dropped and repeated keys multiply. A right-hand column whose name is also
    on the left is renamed with ``prefix`` so the result stays selectable.
    Spark broadcasts a side whose size in bytes allows it.
    """
    clash = set(left.columns)
    renamed = right.select(
        *[F.col(c).alias(prefix + c if c in clash else c) for c in right.columns]
    )
    rk = prefix + right_key if right_key in clash else right_key
    return left.join(renamed, F.col(left_key) == renamed[rk], "inner")


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key; NULL keys form a group of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_avg_max(
    df: DataFrame,
    keys: Sequence[str],
    avg_col: str,
    max_col: str,
    numeric_max: bool = False,
    avg_name: str = "avg_salary",
    max_name: str = "max_age",
) -> DataFrame:
    """Per key, the mean of ``avg_col`` and the maximum of ``max_col``.

    Both columns hold numbers as text. The mean is over the values that read
    as decimal numbers. The maximum compares text by code point ('9' is above
    '72' and '100'), or numbers when ``numeric_max`` is set.

    Spark can only hash-aggregate fixed-width buffers, so a text maximum
    would sort every input row. The text case therefore first hash-aggregates
    to one row per key and ``max_col`` value (partial sums and counts), and
    only that much smaller table reaches the text maximum.
    """
    value = decimal_number(avg_col)
    if numeric_max:
        return df.groupBy(*keys).agg(
            F.avg(value).alias(avg_name),
            F.max(decimal_number(max_col)).alias(max_name),
        )
    partial = df.groupBy(*keys, max_col).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_count")
    )
    return partial.groupBy(*keys).agg(
        F.try_divide(F.sum("_sum"), F.sum("_count")).alias(avg_name),
        F.max(max_col).alias(max_name),
    )


def unbeaten(df: DataFrame, keys: Sequence[str], low: str, high: str, high_too: str) -> DataFrame:
    """The rows that no other row with equal ``keys`` beats.

    A row beats another if its ``low`` is no higher, its ``high`` and
    ``high_too`` are no lower, and one of the three differs. Rows equal in all
    three don't beat each other. None of these values may be NULL.

    Only the lowest ``low`` for each pair of the other two values matters. It is
    passed down to all lesser values of ``high_too`` that occur, and a running
    minimum passes it down to lesser values of ``high``. So rows are never
    compared in pairs; the work grows with the distinct values.
    """
    best = df.groupBy(*keys, high, high_too).agg(F.min(low).alias("_low"))
    levels = df.groupBy(*keys).agg(F.collect_set(high_too).alias("_levels"))
    reached = best.join(levels, list(keys)).withColumn("_level", F.explode(F.filter("_levels", lambda level: level <= F.col(high_too))))
    cells = reached.groupBy(*keys, high, "_level").agg(F.min("_low").alias("_same"), F.min(F.when(F.col("_level") < F.col(high_too), F.col("_low"))).alias("_more"))
    down = Window.partitionBy(*keys, "_level").orderBy(F.desc(high))
    upto, above = down.rowsBetween(Window.unboundedPreceding, 0), down.rowsBetween(Window.unboundedPreceding, -1)
    rivals = cells.select(
        *keys,
        high,
        F.col("_level").alias(high_too),
        F.min("_same").over(upto).alias("_any"),
        F.least(F.min("_same").over(above), F.min("_more").over(upto)).alias("_better"),
    )
    beaten = (F.col("_any") < F.col(low)) | F.coalesce(F.col("_better") <= F.col(low), F.lit(False))
    return df.join(rivals, [*keys, high, high_too]).where(~beaten).select(df.columns)


def limit_rows(
    df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
