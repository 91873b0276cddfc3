"""Parsing delimited lines into typed records, and per-field cleaning rules.

Lines are split on every separator without any quoting rules; fields are
picked by zero-based position. A line that is too short or has a bad value
in a chosen field does not fail the job: it is set apart as a reject, keyed
by its file name and line number, so it can be fixed at the source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.fence import computed_once
from tabulon.functions.parsing import decimal_number, field, split_fields
from tabulon.sources.json_records import Parsed

Reader = Callable[[Column], Column]


def number(text: Column) -> Column:
    """A decimal number, or NULL (which rejects the line)."""
    return decimal_number(text)


def as_written(text: Column) -> Column:
    """The field as it is."""
    return text


def non_empty_text(text: Column) -> Column:
    """The field as written, or NULL when it is empty."""
    return F.when(text != "", text)


def sentinel_or_number(sentinel: str = "?", fill: float = 80.0) -> Reader:
    """``fill`` when the field contains ``sentinel``, else a decimal number."""

    def read(text: Column) -> Column:
        return F.when(text.contains(sentinel), F.lit(float(fill))).otherwise(decimal_number(text))

    return read


def flag_unless_contains(token: str) -> Reader:
    """0.0 when the field contains ``token`` (case-sensitive), else 1.0."""

    def read(text: Column) -> Column:
        return F.when(text.contains(token), F.lit(0.0)).when(text.isNotNull(), F.lit(1.0))

    return read


@dataclass(frozen=True)
class Field:
    """A field to pick: its position, output name and how to read it. A line
    is no record without its ``required`` fields."""

    index: int
    name: str
    read: Reader = number
    required: bool = True


def read_delimited(
    lines: DataFrame,
    fields: Sequence[Field],
    *,
    sep: str = ",",
    min_fields: int | None = None,
    keep: Sequence[str] = ("file_name", "line_no"),
    line_col: str = "line",
) -> DataFrame:
    """Splits ``line_col`` and reads the chosen ``fields``: ``keep``, the line,
    the fields and ``is_record``.

    A line is a record when it has at least ``min_fields`` fields (by default
    one more than the largest required position) and every required field reads
    to a non-NULL value. Extra fields are ignored. Each line is split once.
    """
    need = min_fields if min_fields is not None else max(f.index for f in fields if f.required) + 1
    parts = split_fields(F.col(line_col), sep)
    values = [f.read(field(parts, f.index)).alias(f.name) for f in fields]
    all_read = reduce(lambda a, b: a & b, [F.col(f.name).isNotNull() for f in fields if f.required])
    read = lines.select(*keep, F.col(line_col), *values)
    return computed_once(read.withColumn("is_record", F.coalesce((F.size(parts) >= need) & all_read, F.lit(False))))


def parse_delimited(
    lines: DataFrame,
    fields: Sequence[Field],
    *,
    sep: str = ",",
    min_fields: int | None = None,
    keep: Sequence[str] = ("file_name", "line_no"),
    line_col: str = "line",
) -> Parsed:
    """The records of ``read_delimited``, and the lines that are none."""
    read = read_delimited(lines, fields, sep=sep, min_fields=min_fields, keep=keep, line_col=line_col)
    records = read.filter("is_record").select(*keep, *[f.name for f in fields])
    rejects = read.filter("not is_record").select(*keep, line_col)
    return Parsed(records, rejects)


def impute_sentinel(
    df: DataFrame, col: str, sentinel: str = "?", fill: float = 80.0
) -> DataFrame:
    """Replaces a text value containing ``sentinel`` with the constant ``fill``
    and reads any other value as a decimal number; NULL stays NULL."""
    return df.withColumn(col, sentinel_or_number(sentinel, fill)(F.col(col)))


def encode_binary(df: DataFrame, tokens: Mapping[str, str]) -> DataFrame:
    """For each ``{column: token}``, 0.0 when the text contains the token,
    1.0 otherwise (unknown text included); NULL stays NULL."""
    out = df
    for col, token in tokens.items():
        out = out.withColumn(col, flag_unless_contains(token)(F.col(col)))
    return out
