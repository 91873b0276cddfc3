"""Binding positional columns to a declared, typed schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholders used only so that Spark marks a checked column non-nullable;
# a NULL never reaches them because the check fails the job first.
_NEVER_USED = {
    T.StringType: "",
    T.IntegerType: 0,
    T.LongType: 0,
    T.DoubleType: 0.0,
    T.FloatType: 0.0,
    T.ShortType: 0,
    T.ByteType: 0,
    T.BooleanType: False,
}


def _typed(c: Column, field: T.StructField) -> Column:
    typed = c.cast(field.dataType)
    fallback = _NEVER_USED.get(type(field.dataType))
    if not field.nullable and fallback is not None:
        typed = F.coalesce(typed, F.lit(fallback).cast(field.dataType))
    return typed.alias(field.name)


def _not_null_check(c: Column, field: T.StructField) -> Column:
    message = f"NULL value in non-nullable field '{field.name}'"
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(F.lit(True))


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Binds the columns of ``df`` by position to ``schema``.

    Columns are renamed and cast to the declared types. A NULL in a field
    declared non-nullable fails the job with an error naming the field, so a
    bad input never yields a partial result. The check is a filter, so it
    runs even when a later step reads no column (a plain row count).
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"schema has {len(schema.fields)} fields but the table has {len(df.columns)} columns"
        )
    pairs = list(zip(df.columns, schema.fields, strict=False))
    checks = [
        _not_null_check(F.col(src).cast(f.dataType), f) for src, f in pairs if not f.nullable
    ]
    checked = df.filter(reduce(lambda a, b: a & b, checks)) if checks else df
    return checked.select(*[_typed(F.col(src), f) for src, f in pairs])
