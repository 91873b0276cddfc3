"""Loading all landed files into typed tables, with every line accounted for.

One run takes the fuel, car, flower and staff files that no run before it has
loaded. Each of their lines is a header, a record or rejected. The run writes
the typed records of each data set, the rejected lines and the counts per file,
and publishes them together. So a run that died, or one over files that are
all loaded, leaves the published tables as they were.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.cleaning import Field, read_delimited
from tabulon.plans import cars, flowers, fuel, hr
from tabulon.sources.json_records import read_json_objects
from tabulon.sources.landed import LINE_KEY, clean_lines, mark_file_headers, read_table
from tabulon.sources.publication import Publication
from tabulon.streaming.runtime import job_folder

HEADER, RECORD, REJECTED = "header", "record", "rejected"
KEEP = (*LINE_KEY, "header")
ACCOUNTS = "data_set string, file_name string, lines bigint, headers bigint, records bigint, rejected bigint"


def _with_word(word: str, fields: tuple[Field, ...], min_fields: int) -> Callable[[DataFrame], DataFrame]:
    """Reads data whose header lines hold a certain word."""
    return lambda lines: read_delimited(lines.withColumn("header", F.col("line").contains(word)), fields, min_fields=min_fields, keep=KEEP)


def _with_first_line(fields: tuple[Field, ...], min_fields: int) -> Callable[[DataFrame], DataFrame]:
    """Reads data in which a file's first line is its header."""
    return lambda lines: read_delimited(mark_file_headers(lines), fields, min_fields=min_fields, keep=KEEP)


def _staff(lines: DataFrame) -> DataFrame:
    return read_json_objects(lines.withColumn("header", F.lit(False)), "line", hr.STAFF_FIELDS, KEEP)


@dataclass(frozen=True)
class DataSet:
    """The line table of a data set, its record columns, and how lines are read:
    with ``header``, ``is_record`` and the columns."""

    table: str
    columns: str
    read: Callable[[DataFrame], DataFrame]


DATA_SETS = {
    "fuel": DataSet(
        "fuel_lines",
        "mpg double, cylinders double, hp double, acceleration double, model_year double",
        _with_word(fuel.HEADER_TOKEN, fuel.FUEL_FIELDS, fuel.MIN_FIELDS),
    ),
    "car": DataSet(
        "car_lines", "doors double, body double, hp double, rpm double, mpg double", _with_first_line(cars.CAR_FIELDS, cars.MIN_FIELDS)
    ),
    "flower": DataSet(
        "flower_lines",
        "species string, sepal_length double, sepal_width double, petal_length double, petal_width double",
        _with_word(flowers.HEADER_TOKEN, flowers.FLOWER_FIELDS, flowers.MIN_FIELDS),
    ),
    "staff": DataSet("staff_lines", ", ".join(f"{c} string" for c in hr.STAFF_FIELDS), _staff),
}


def sorted_lines(lines: DataFrame, data_set: str) -> DataFrame:
    """Every line once, with its ``kind``, a record's columns, and the text of a
    rejected line.

    A line registered twice counts once. Copies are removed last, so that only
    the columns that are kept are shuffled.
    """
    read = DATA_SETS[data_set].read(clean_lines(lines.select(*LINE_KEY, "line")))
    kind = F.when(F.col("header"), HEADER).when(F.col("is_record"), RECORD).otherwise(REJECTED)
    columns = [c for c in read.columns if c not in (*KEEP, "line", "is_record")]
    return (
        read.withColumn("kind", kind)
        .select(
            *LINE_KEY,
            "kind",
            *[F.when(F.col("kind") == RECORD, F.col(c)).alias(c) for c in columns],
            F.when(F.col("kind") == REJECTED, F.col("line")).alias("line"),
        )
        .distinct()
    )


class LandedTables:
    """The loaded tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.published = Publication(spark, folder)

    def _lines(self, data_set: str) -> DataFrame:
        columns = f"file_name string, line_no int, {DATA_SETS[data_set].columns}, line string, kind string"
        return self.published.read(data_set, columns)

    def records(self, data_set: str) -> DataFrame:
        """The typed records of ``fuel``, ``car``, ``flower`` or ``staff``."""
        return self._lines(data_set).where(F.col("kind") == RECORD).drop("line", "kind")

    def rejected(self) -> DataFrame:
        """All rejected lines: ``data_set``, ``file_name``, ``line_no``, ``line``."""
        parts = [
            self._lines(name).where(F.col("kind") == REJECTED).select(F.lit(name).alias("data_set"), *LINE_KEY, "line") for name in DATA_SETS
        ]
        return reduce(DataFrame.unionByName, parts)

    def accounts(self) -> DataFrame:
        """Per file, its ``lines``: those that are ``headers``, ``records`` and ``rejected``."""
        return self.published.read("accounts", ACCOUNTS)

    def load(self, tables_dir: str) -> None:
        """Loads the files of the line tables in ``tables_dir`` that are not loaded yet.

        A file is known by its name, and lands whole. Each line table is parsed
        in one pass; counts come from what was written.
        """
        spark, run = self.published.spark, self.published.begin()
        accounts = []
        for name, data_set in DATA_SETS.items():
            loaded = self.accounts().where(F.col("data_set") == name).select("file_name")
            lines = read_table(spark, f"{tables_dir.rstrip('/')}/{data_set.table}.parquet")
            new = sorted_lines(lines.join(loaded, "file_name", "left_anti"), name)
            run.write(name, new, partition_by=["kind"])
            written = spark.read.schema("file_name string, kind string").parquet(run.folder(name))
            count = {kind: F.count_if(F.col("kind") == kind) for kind in (HEADER, RECORD, REJECTED)}
            accounts.append(
                written.groupBy(F.lit(name).alias("data_set"), "file_name").agg(
                    F.count("*").alias("lines"), count[HEADER].alias("headers"), count[RECORD].alias("records"), count[REJECTED].alias("rejected")
                )
            )
        run.write("accounts", reduce(DataFrame.unionByName, accounts))
        if spark.read.schema(ACCOUNTS).parquet(run.folder("accounts")).isEmpty():
            run.discard()
        else:
            run.publish()


def landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all landed files and returns the account of every file.

    The tables lie below the shared checkpoint folder, in a place that follows
    from the input. So a second call over the same files loads none twice.
    """
    sources = [f"{tables_dir.rstrip('/')}/{d.table}.parquet" for d in DATA_SETS.values()]
    tables = LandedTables(spark, job_folder(spark, "landing_load", *sources))
    tables.load(tables_dir)
    return tables.accounts()
