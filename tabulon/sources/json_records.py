"""JSON objects held as text: one object per line or per string column.

Fields are read with an all-text schema: a JSON string gives its decoded
text, a number its digits, ``null`` or a missing field NULL. Single-quoted
strings are accepted. Text that is not one JSON object (blank, truncated,
an array, a bare value or trailing junk) is set apart for quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.fence import computed_once

_WHITESPACE = " \t\n\r\f"
# A value that is a number which would not keep its text (it has a fraction or an
# exponent, or is -0), and what stands before it since the last such value;
# strings are stepped over.
_REWRITTEN_HINT = r":\s*(?:-0|-?[0-9]+[.eE])"
_REWRITTEN = (
    r"""\G((?:[^"':]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"""
    r"""|:(?!\s*(?:-0|-?[0-9]+[.eE])))*+:\s*)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"""
)


@dataclass(frozen=True)
class Parsed:
    """Rows that parsed, and the input rows that did not."""

    records: DataFrame
    rejects: DataFrame


def _text_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(_WHITESPACE))


def _end_mark(text: Column) -> Column:
    """A text of its own for every input, which the input can't hold itself."""
    return F.xxhash64(text).cast("string")


def _end_field(schema: T.StructType) -> str:
    return max(["_end", *schema.fieldNames()], key=len) + "_"


def _in_list(text: Column, end: str, mark: Column) -> Column:
    """The text as an element of a JSON array, before an end mark.

    The parser reads an array up to the first bracket that closes it, whatever
    follows. So only a text that is complete in itself leaves the mark in
    second place.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{end}":"'), mark, F.lit('"}]'))


def _parse(text: Column, schema: T.StructType) -> Column:
    """What a text holds, as an array: its object and an end mark, if it is one object."""
    trimmed = _trimmed(text)
    as_written = F.when(trimmed.rlike(_REWRITTEN_HINT), F.regexp_replace(trimmed, _REWRITTEN, '$1"$2"')).otherwise(trimmed)
    text_only = all(isinstance(f.dataType, T.StringType) for f in schema.fields)
    listed = _in_list(as_written if text_only else trimmed, _end_field(schema), _end_mark(text))
    marked = T.StructType([*schema.fields, T.StructField(_end_field(schema), T.StringType())])
    return F.from_json(listed, T.ArrayType(marked), {"allowSingleQuotes": "true"})


def _is_object(parsed: Column, text: Column, schema: T.StructType) -> Column:
    trimmed = _trimmed(text)
    single = (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & (F.get(parsed, 1)[_end_field(schema)] == _end_mark(text))
    return F.coalesce(single & trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))


def read_json_objects(df: DataFrame, text_col: str, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Reads ``text_col`` as JSON objects into all-text ``fields``: ``keep``,
    the text, the fields and ``is_record``, whether it is one object.

    Each line is parsed exactly once (see ``computed_once``), however many
    conditions and output columns use the parsed struct.
    """
    schema = _text_schema(fields)
    parsed = computed_once(df.select(*keep, F.col(text_col), _parse(F.col(text_col), schema).alias("_j")))
    return parsed.select(
        *keep, text_col, *[F.get("_j", F.lit(0))[f].alias(f) for f in fields], _is_object(F.col("_j"), F.col(text_col), schema).alias("is_record")
    )


def parse_json_objects(
    df: DataFrame,
    text_col: str,
    fields: Sequence[str],
    keep: Sequence[str],
) -> Parsed:
    """The objects of ``read_json_objects``, and the rows that hold none."""
    read = read_json_objects(df, text_col, fields, keep)
    return Parsed(read.filter("is_record").select(*keep, *fields), read.filter("not is_record").select(*keep, text_col))


def parse_json_strings(
    df: DataFrame,
    col: str,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Turns a column of JSON object strings into columns.

    With a ``schema`` the fields get its types. Without one, the distinct
    top-level keys are found in one distributed pass (only the key names
    reach the driver), sorted, and read as text, as schema inference does.
    Rows that are not a JSON object are dropped.
    """
    others = [c for c in df.columns if c != col]
    if schema is None:
        keys = (
            df.select(F.explode(F.json_object_keys(F.col(col))).alias("k"))
            .distinct()
            .orderBy("k")
        )
        schema = T.StructType([T.StructField(r["k"], T.StringType()) for r in keys.collect()])
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    staged = computed_once(df.select(*others, F.col(col), _parse(F.col(col), schema).alias("_j")))
    return staged.filter(_is_object(F.col("_j"), F.col(col), schema)).select(
        *others, *[F.col("_j")[0][f.name].alias(f.name) for f in schema.fields]
    )


def _with_fields(df: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``_fields``, the top-level fields of each row that is one object."""
    text = F.col(text_col)
    trimmed = _trimmed(text)
    listed = F.from_json(_in_list(trimmed, "_end_", _end_mark(text)), "array<variant>", {"allowSingleQuotes": "true"})
    read = computed_once(df.select(*keep, trimmed.startswith("{").alias("_ok"), _end_mark(text).alias("_mark"), listed.alias("_j")))
    complete = (F.size("_j") == 2) & (F.try_variant_get(F.get("_j", F.lit(1)), "$._end_", "string") == F.col("_mark"))
    return read.where(F.col("_ok") & complete).select(*keep, F.get("_j", F.lit(0)).cast("map<string, variant>").alias("_fields"))


def found_fields(df: DataFrame, text_col: str) -> DataFrame:
    """The top-level ``field`` names of all JSON objects in ``text_col``, and the
    ``type`` that fits all values of each.

    It is ``bigint`` for whole numbers of up to 64 bits, ``double`` for other
    numbers, ``boolean``, ``array`` or ``struct``, and ``string`` for text, for
    values of several kinds and where all are null. Names are compared exactly.
    Neither the order of rows nor of fields matters, and copies change nothing.
    """
    each = _with_fields(df, text_col, []).select(F.explode("_fields").alias("field", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    seen = each.select("field", kind.alias("kind")).groupBy("field", "kind").agg(F.count("*").alias("_n"))

    def only(*kinds: str) -> Column:
        values = F.when(F.col("kind") != "VOID", F.col("kind").isin(*kinds))
        return F.coalesce(F.bool_and(values), F.lit(False))

    found = F.when(only("BIGINT"), "bigint").when(only("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "double").when(only("BOOLEAN"), "boolean")
    return seen.groupBy("field").agg(found.when(only("ARRAY"), "array").when(only("OBJECT"), "struct").otherwise("string").alias("type"))


def read_found_fields(df: DataFrame, text_col: str, fields: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """``keep`` and one column for each of ``fields``, as ``found_fields`` names
    and types them, for every row that is one JSON object. Elements of arrays and
    whole structs stay variants."""

    def column(name: str, kind: str) -> Column:
        value = F.try_element_at("_fields", F.lit(name))
        if kind == "struct":
            return F.when(~F.is_variant_null(value), value).alias(name)
        return value.try_cast("array<variant>" if kind == "array" else kind).alias(name)

    return _with_fields(df, text_col, keep).select(*keep, *[column(name, kind) for name, kind in fields])
