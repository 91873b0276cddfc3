"""Fuel economy regression: clean landed CSV lines, profile, fit, score.

Fuel-economy tests land as CSV files kept one row per line
(``fuel_lines``). Header lines are recognised by the word ``CYLINDERS``.
Unknown horsepower is written with ``?`` and filled with the constant 80.0.
The model is ordinary least squares of mpg on cylinders, horsepower,
acceleration and model year.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.cleaning import Field, parse_delimited, sentinel_or_number
from tabulon.operators.features import feature_array
from tabulon.operators.regression import (
    LinearFit,
    backtest,
    coefficient_rows,
    coefficient_table,
    linreg_fit,
    linreg_predict,
    prediction_expr,
    regression_r2,
    subset_fits,
)
from tabulon.operators.relational import count_rows
from tabulon.operators.sampling import assign_parts, part_column
from tabulon.operators.stats import target_correlations
from tabulon.sources.json_records import Parsed
from tabulon.sources.landed import LINE_KEY, clean_lines, drop_lines_containing, read_table, without_copies

HEADER_TOKEN = "CYLINDERS"
LABEL = "mpg"
FEATURES = ("cylinders", "hp", "acceleration", "model_year")
# Positions of the chosen fields in a fuel line, and the fill for unknown hp.
FUEL_FIELDS = (
    Field(0, "mpg"),
    Field(1, "cylinders"),
    Field(3, "hp", sentinel_or_number("?", 80.0)),
    Field(5, "acceleration"),
    Field(6, "model_year"),
)
MIN_FIELDS = 7
# All six numeric columns, in the order of the file, and where the other two stand.
CANDIDATES = ("cylinders", "displacement", "hp", "weight", "acceleration", "model_year")
MORE_FIELDS = (Field(2, "displacement"), Field(4, "weight"))
SPLIT_WEIGHTS = (0.9, 0.1)
SPLIT_NAMES = ("train", "test")
SPLIT_SEED = 1


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/fuel_lines.parquet")


def fuel_data_lines(lines: DataFrame) -> DataFrame:
    """Lines without the header word, carriage returns removed."""
    narrow = lines.select("file_name", "line_no", "line")
    return clean_lines(drop_lines_containing(narrow, HEADER_TOKEN))


def parse_fuel_lines(lines: DataFrame, more: Sequence[Field] = ()) -> Parsed:
    """Numeric fuel records, with ``more`` fields if wanted, and the data lines
    that do not parse; row by row, so it runs on streams too."""
    return parse_delimited(fuel_data_lines(lines), [*FUEL_FIELDS, *more], min_fields=MIN_FIELDS)


def parse_fuel(lines: DataFrame) -> Parsed:
    """``parse_fuel_lines`` with copies of a line counted once.

    Copies are removed after parsing, on the parsed columns, so the shuffle
    carries five doubles instead of free-text vehicle names.
    """
    parsed = parse_fuel_lines(lines)
    return Parsed(without_copies(parsed.records), without_copies(parsed.rejects))


def fuel_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, line_no, mpg, cylinders, hp, acceleration, model_year)``."""
    return parse_fuel(_lines(spark, tables_dir)).records


def fuel_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines the regression cannot use, with file name and line number."""
    return parse_fuel(_lines(spark, tables_dir)).rejects


def fuel_data_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines left after header removal, malformed ones included."""
    lines = _lines(spark, tables_dir)
    data = lines.filter(~F.col("line").contains(HEADER_TOKEN)).select(*LINE_KEY).distinct()
    return count_rows(data)


def fuel_mpg_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of mpg with each numeric column, mpg itself included."""
    return target_correlations(fuel_records(spark, tables_dir), LABEL, [LABEL, *FEATURES])


def split_column() -> Column:
    """``train`` or ``test`` per record, from a keyed hash (10% test)."""
    return part_column(SPLIT_WEIGHTS, SPLIT_NAMES, LINE_KEY, SPLIT_SEED)


def fuel_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part, train or test, of every fuel record."""
    keys = parse_fuel_lines(_lines(spark, tables_dir)).records.select(*LINE_KEY).distinct()
    return assign_parts(keys, SPLIT_WEIGHTS, SPLIT_NAMES, LINE_KEY, SPLIT_SEED)


def fuel_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and ordered feature list of every record."""
    return fuel_records(spark, tables_dir).select(
        "file_name", "line_no", F.col(LABEL).alias("label"), feature_array(FEATURES).alias("features")
    )


def fit_fuel_model(records: DataFrame) -> LinearFit:
    """Least squares of mpg on the four features over ``records``."""
    return linreg_fit(records, FEATURES, LABEL)


def _scored(model: LinearFit, records: DataFrame) -> DataFrame:
    return linreg_predict(model, records, FEATURES).select(
        "file_name", "line_no", F.col(LABEL).alias("label"), "prediction", *[c for c in records.columns if c == "part"]
    )


def fuel_linreg_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and slopes of the fit over all records."""
    return coefficient_table(spark, fit_fuel_model(fuel_records(spark, tables_dir)), FEATURES)


def fuel_predict_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record scored with the fit over all records."""
    records = fuel_records(spark, tables_dir)
    return _scored(fit_fuel_model(records), records)


def fuel_linreg_training_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R2 of the fit over all records, on those records."""
    return regression_r2(fuel_predict_all(spark, tables_dir))


def fuel_residuals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the linear fit is weakest: per model year, the number of
    records, the mean residual (mpg minus the fit over all records), the
    residual's sample deviation and the root mean squared residual."""
    records = fuel_records(spark, tables_dir)
    model = fit_fuel_model(records)
    residual = F.col(LABEL) - prediction_expr(model)
    return (
        records.select("model_year", residual.alias("residual"))
        .groupBy("model_year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("residual").alias("mean_residual"),
            F.stddev_samp("residual").alias("residual_stddev"),
            F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        )
    )


@dataclass(frozen=True)
class RegressionRun:
    """One run of the regression job: the model and the scored records."""

    model: LinearFit
    scored: DataFrame  # every record with label, prediction and part


def run_regression(spark: SparkSession, tables_dir: str) -> RegressionRun:
    """Split 90/10, fit on the training part and score every record."""
    records = fuel_records(spark, tables_dir).withColumn("part", split_column())
    model = fit_fuel_model(records.filter(F.col("part") == "train"))
    return RegressionRun(model, _scored(model, records))


def fuel_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for the test records of the regression job."""
    run = run_regression(spark, tables_dir)
    return run.scored.filter(F.col("part") == "test").drop("part")


def _part_r2(part: str) -> Column:
    inside = F.col("part") == part
    err = F.when(inside, F.col("label") - F.col("prediction"))
    y = F.when(inside, F.col("label"))
    return F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(y) * F.count(y))


def fuel_regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, coefficients, training R2 and test R2 of one run.

    Counts and both R2 values come from one aggregation over the scored
    records; the coefficients are the fitted model's.
    """
    run = run_regression(spark, tables_dir)
    metrics = run.scored.agg(
        F.count(F.when(F.col("part") == "train", 1)).cast("double").alias("train_rows"),
        F.count(F.when(F.col("part") == "test", 1)).cast("double").alias("test_rows"),
        _part_r2("train").alias("training_r2"),
        _part_r2("test").alias("test_r2"),
    )
    metric_rows = metrics.unpivot([], ["train_rows", "test_rows", "training_r2", "test_r2"], "metric", "value")
    coefs = spark.createDataFrame(coefficient_rows(run.model, FEATURES), "metric string, value double")
    return metric_rows.unionByName(coefs)


def fuel_test_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R2 of the regression job's model on its test records."""
    return regression_r2(fuel_regression(spark, tables_dir))


def fuel_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns the regression should keep: R2 and BIC of the fit on every
    choice of the six numeric columns, and the ``best`` choice by BIC.

    Records without a numeric displacement or weight are left out of all fits,
    so that they can be compared.
    """
    records = parse_fuel_lines(_lines(spark, tables_dir), MORE_FIELDS).records.distinct()
    fits = subset_fits(records, CANDIDATES, LABEL)
    best = min((f for f in fits if f.bic is not None), key=lambda f: (f.bic, len(f.features)), default=None)
    rows = [("+".join(f.features), f.r2, f.bic, f is best) for f in fits]
    return spark.createDataFrame(rows, "features string, r2 double, bic double, best boolean")


def fuel_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the regression holds on new data: for each month, the error of the
    model that was fitted to everything landed before it.

    Months are those in which files were registered, in UTC.
    """
    lines = drop_lines_containing(_lines(spark, tables_dir).select(*LINE_KEY, "line", "loaded_at"), HEADER_TOKEN)
    records = parse_delimited(clean_lines(lines), FUEL_FIELDS, min_fields=MIN_FIELDS, keep=[*LINE_KEY, "loaded_at"]).records.distinct()
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    scores = backtest(records.withColumn("month", F.trunc(day, "month")), FEATURES, LABEL, "month")
    rows = [(s.period, s.train_rows, s.test_rows, s.rmse, s.bias, s.r2) for s in scores]
    return spark.createDataFrame(rows, "month date, train_rows bigint, test_rows bigint, rmse double, bias double, r2 double")
