"""Landed line tables: one row per physical line of a file that arrived.

A line table has ``file_name``, ``line_no``, ``line`` and ``loaded_at``. A file
that was registered twice gives identical copies of its rows, and a row's
``(file_name, line_no)`` identifies it, so copies are removed on that key.
Files written on Windows leave a carriage return at the end of each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.parsing import without_trailing_cr

LINE_KEY = ("file_name", "line_no")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(path)


def clean_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Removes the trailing carriage return of CRLF files from ``line_col``."""
    return lines.withColumn(line_col, without_trailing_cr(line_col))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: copies of a line count once.

    Copies agree on every column, so a plain ``distinct`` over the narrow
    projection is the same as keeping one row per key, and it plans as a hash
    aggregate with a map-side partial step (no sort, no skew on hot files
    because the hash covers the line number too).
    """
    return lines.select("file_name", "line_no", "line").distinct()


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as the session has shuffle partitions.

    Adaptive execution leaves that number as it is. What then groups by the keys,
    or by more, needs no other shuffle, and each task holds only its share of the
    groups in memory, however much of the input a task reads.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def without_copies(records: DataFrame) -> DataFrame:
    """``records`` with copies of a line counted once, for inputs of any size."""
    return dealt_out(records, *LINE_KEY).distinct()


def drop_lines_containing(lines: DataFrame, token: str, line_col: str = "line") -> DataFrame:
    """Drops every line that contains ``token`` (case-sensitive).

    This is how header lines are removed when a header word is known; a data
    line that happens to contain the token is dropped as well.
    """
    return lines.filter(~F.col(line_col).contains(token))


def drop_header_lines(lines: DataFrame, header: str, line_col: str = "line") -> DataFrame:
    """Drops every line equal to a known header text, wherever it appears."""
    return lines.filter(F.col(line_col) != F.lit(header))


def _file_headers(lines: DataFrame, header_line_no: int) -> DataFrame:
    headers = lines.filter(F.col("line_no") == header_line_no)
    return headers.select(F.col("file_name").alias("h_file"), F.col("line").alias("header_line")).distinct()


_IS_HEADER = "file_name = h_file and line = header_line"


def drop_file_headers(
    lines: DataFrame, header_line_no: int = 1, first_lines: DataFrame | None = None
) -> DataFrame:
    """Drops every line equal to its own file's first line.

    A file's first line is its header; a second copy of it further down (two
    exports concatenated) is dropped too. ``first_lines`` supplies the
    headers from elsewhere (default: ``lines`` itself).

    The check is an anti join on ``(file_name, line)`` against one header row
    per file. Spark broadcasts the headers if they are small in bytes. If not,
    the text in the key spreads a very large file over many partitions, and
    adaptive execution splits one that is crowded by copies of a line.
    """
    headers = _file_headers(lines if first_lines is None else first_lines, header_line_no)
    return lines.join(headers, F.expr(_IS_HEADER), "left_anti")


def mark_file_headers(lines: DataFrame, name: str = "header", header_line_no: int = 1) -> DataFrame:
    """Adds whether a line is one that ``drop_file_headers`` drops."""
    marked = lines.join(_file_headers(lines, header_line_no), F.expr(_IS_HEADER), "left")
    return marked.withColumn(name, F.col("h_file").isNotNull()).drop("h_file", "header_line")
