"""Car makes, from both the car specifications and the fuel tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.cleaning import Field
from tabulon.plans import cars, fuel
from tabulon.sources.landed import LINE_KEY, read_table, without_copies


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def _first_word(text: Column) -> Column:
    """What stands before the first space, leading ones aside."""
    return F.substring_index(F.ltrim(text), " ", 1)


CAR_MAKE = Field(0, "make", _trimmed, required=False)
TESTED_MAKE = Field(7, "make", _first_word, required=False)


def make_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make, its ``cars`` and their mean listed city fuel economy, and its fuel
    ``tests`` and the mean economy that they measured.

    Both sides are put below each other and aggregated once. So a make that only
    one side knows keeps its row, with 0 and NULL for the other, and no make,
    however common, has to be joined.
    """
    listed = cars.parse_cars(read_table(spark, f"{tables_dir.rstrip('/')}/car_lines.parquet"), (CAR_MAKE,)).records
    tested = fuel.parse_fuel_lines(read_table(spark, f"{tables_dir.rstrip('/')}/fuel_lines.parquet"), (TESTED_MAKE,)).records
    tested = without_copies(tested.select(*LINE_KEY, "make", "mpg"))
    both = listed.select("make", F.col("mpg").alias("listed"), F.lit(None).cast("double").alias("tested")).unionByName(
        tested.select("make", F.lit(None).cast("double").alias("listed"), F.col("mpg").alias("tested"))
    )
    return (
        both.where("make != ''")
        .groupBy("make")
        .agg(
            F.count("listed").alias("cars"),
            F.avg("listed").alias("listed_mpg"),
            F.count("tested").alias("tests"),
            F.avg("tested").alias("tested_mpg"),
        )
    )
