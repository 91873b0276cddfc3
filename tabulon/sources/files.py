"""Readers for raw files: JSON lines, headed CSV and plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json_lines(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """One JSON object per line. Without a schema Spark infers one, with the
    fields sorted by name; quoted numbers stay text. Give a schema to skip the
    inference pass over the data."""
    reader = spark.read.option("allowSingleQuotes", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files whose first line names the columns.

    Every column is text: no schema inference pass, and values are typed
    later by the operators that need numbers.
    """
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, header included, as ``(file_name, value)``.

    Lines are read whole; a trailing carriage return of CRLF files is removed
    by the line ending handling of the text reader.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
