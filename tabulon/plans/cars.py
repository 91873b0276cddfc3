"""Car segmentation: encode and standardise car specifications, then group
the cars into segments with k-means.

Car specifications land as CSV files kept one row per line
(``car_lines``). A file's first line is its header; any line equal to it is
dropped. Doors and body style become 0/1 flags; horsepower, peak RPM and
city MPG are read as numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.cleaning import Field, as_written, flag_unless_contains, parse_delimited
from tabulon.operators.clustering import (
    Centers,
    cluster_centers,
    cluster_sizes,
    compare_segmentations,
    kmeans_assign,
    kmeans_fit,
)
from tabulon.operators.features import standardize, zscore
from tabulon.operators.regression import grouped_linreg_fit
from tabulon.operators.relational import unbeaten
from tabulon.operators.staging import fit_input
from tabulon.operators.stats import column_means, column_stddevs, counted_moments
from tabulon.sources.json_records import Parsed
from tabulon.sources.landed import LINE_KEY, clean_lines, drop_file_headers, read_table, without_copies

INPUTS = ("doors", "body", "hp", "rpm", "mpg")
# Field positions in a car line, and the words that give a 0.0 flag.
CAR_FIELDS = (
    Field(3, "doors", flag_unless_contains("two")),
    Field(4, "body", flag_unless_contains("sedan")),
    Field(7, "hp"),
    Field(8, "rpm"),
    Field(9, "mpg"),
)
MIN_FIELDS = 10
MAKE = Field(0, "make", as_written)
PRICE = Field(11, "price", required=False)  # often unknown
K = 4
SEED = 1

Stats = dict[str, tuple[float | None, float | None]]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/car_lines.parquet")


def parse_car_lines(lines: DataFrame, first_lines: DataFrame | None = None) -> Parsed:
    """Clustering inputs per car line, and the data lines that do not parse.

    A line equal to its file's first line is a header and is dropped. The
    first lines come from ``lines`` itself unless ``first_lines`` (rows of
    ``file_name``, ``line_no`` = 1 and ``line``) is given, as a stream does
    with the first lines it has seen so far.
    """
    narrow = clean_lines(lines.select("file_name", "line_no", "line"))
    firsts = None if first_lines is None else clean_lines(first_lines.select("file_name", "line_no", "line"))
    data = drop_file_headers(narrow, first_lines=firsts)
    return parse_delimited(data, CAR_FIELDS, min_fields=MIN_FIELDS)


def parse_cars(lines: DataFrame, more: Sequence[Field] = ()) -> Parsed:
    """``parse_car_lines`` with copies of a line counted once, and with ``more``
    fields if wanted.

    Copies go before parsing, so that numbers stay as written.
    """
    data = without_copies(drop_file_headers(clean_lines(lines.select("file_name", "line_no", "line"))))
    return parse_delimited(data, [*CAR_FIELDS, *more], min_fields=MIN_FIELDS)


def car_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, line_no, doors, body, hp, rpm, mpg)`` per car line."""
    return parse_cars(_lines(spark, tables_dir)).records


def car_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car lines the clustering cannot use, such as unknown horsepower."""
    return parse_cars(_lines(spark, tables_dir)).rejects


def car_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each clustering input."""
    return column_means(car_features(spark, tables_dir), INPUTS)


def car_feature_stddevs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each clustering input."""
    return column_stddevs(car_features(spark, tables_dir), INPUTS)


def car_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every car's inputs as z-scores (NaN for a constant input)."""
    z, _ = standardize(car_features(spark, tables_dir), INPUTS)
    return z


@dataclass(frozen=True)
class SegmentModel:
    """Everything needed to place a car in a segment."""

    stats: Stats  # input -> (mean, sample deviation)
    centers: Centers  # k centres in z-score units, in INPUTS order


def _counted_inputs(records: DataFrame) -> DataFrame:
    """The distinct inputs and how many cars have them. Inputs take few values, so
    whatever a fit does next costs little; the records are read once."""
    return records.groupBy(*INPUTS).agg(F.count("*").alias("cars"))


def fit_segments(records: DataFrame, k: int = K, seed: int = SEED) -> SegmentModel:
    """Means and deviations, then k-means on the z-scores, both over the
    distinct inputs weighted by their number of cars."""
    with fit_input(_counted_inputs(records), "car-inputs", cached=False) as counted:
        stats = counted_moments(counted, INPUTS, "cars")
        z, _ = standardize(counted, INPUTS, stats)
        return SegmentModel(stats, kmeans_fit(z, INPUTS, k=k, seed=seed, weight="cars"))


def car_segment_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many segments to use: for two to eight, the centres in z-scores, the
    cost and the silhouette of a k-means result."""
    with fit_input(_counted_inputs(car_features(spark, tables_dir)), "car-inputs", cached=False) as counted:
        z, _ = standardize(counted, INPUTS, counted_moments(counted, INPUTS, "cars"))
        found = compare_segmentations(z, INPUTS, range(2, 9), weight="cars")
    rows = [(s.k, s.centers, s.cost, s.silhouette) for s in found]
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, cost double, silhouette double")


def assign_segments(records: DataFrame, model: SegmentModel) -> DataFrame:
    """z-scores under the fitted statistics and the nearest centre."""
    z, _ = standardize(records, INPUTS, model.stats)
    return kmeans_assign(z, INPUTS, model.centers, "cluster")


def run_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cars with their z-scores and segment."""
    records = car_features(spark, tables_dir)
    return assign_segments(records, fit_segments(records))


def car_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment (0 to k - 1) of every car."""
    return run_segmentation(spark, tables_dir).select("file_name", "line_no", "cluster")


def car_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars per non-empty segment."""
    return cluster_sizes(run_segmentation(spark, tables_dir))


def car_segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment in the inputs' own units, to name the segments.

    One row per non-empty segment: ``n`` cars, and the mean of each input
    as parsed (for the flags, the share of cars that are not two-door and
    not sedans).
    """
    records = car_features(spark, tables_dir)
    model = fit_segments(records)
    z_names = [f"z_{c}" for c in INPUTS]
    scored = records.select(
        *INPUTS, *[zscore(c, *model.stats[c]).alias(z) for c, z in zip(INPUTS, z_names, strict=True)]
    )
    assigned = kmeans_assign(scored, z_names, model.centers, "cluster")
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in INPUTS]
    )


def car_kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean z-score of each input per segment."""
    return cluster_centers(run_segmentation(spark, tables_dir), INPUTS)


def car_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate for every car listed without a price.

    Prices are a linear function of the five inputs, with a constant for each
    make, fitted to all cars with a price. The estimate is NULL for a make
    that has none.
    """
    records = parse_cars(_lines(spark, tables_dir), (MAKE, PRICE)).records
    model = grouped_linreg_fit(records, INPUTS, "price", "make")
    unpriced = records.where("price is null").drop("price")
    return model.predict(unpriced, "price").select(*LINE_KEY, "make", "price")


def car_best_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cars with a price that no other of their kind beats on price, power and
    city fuel economy together. Cars are of one kind if both flags agree."""
    priced = parse_cars(_lines(spark, tables_dir), (MAKE, PRICE)).records.where("price is not null")
    best = unbeaten(priced, ["doors", "body"], "price", "hp", "mpg")
    return best.select(*LINE_KEY, "make", "doors", "body", "hp", "mpg", "price")
