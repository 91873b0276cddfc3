"""Flower species classification: parse measurements, index species, fit a
depth-2 decision tree, and evaluate it.

Measurements land as CSV files kept one row per line (``flower_lines``);
headers are recognised by the word ``Sepal``. Species text is kept exactly
as written, so ``montana`` and ``Montana`` are different labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.classification import (
    classification_accuracy,
    confusion_matrix,
    predictions_by_depth,
    tree_fit,
    tree_predict,
    tree_size,
)
from tabulon.operators.cleaning import Field, non_empty_text, parse_delimited
from tabulon.operators.features import assemble_features, decode_labels, feature_array, index_labels
from tabulon.operators.relational import group_count
from tabulon.operators.sampling import assign_parts, part_column
from tabulon.operators.staging import fit_input
from tabulon.operators.stats import target_correlations
from tabulon.sources.json_records import Parsed
from tabulon.sources.landed import LINE_KEY, clean_lines, drop_lines_containing, read_table

HEADER_TOKEN = "Sepal"
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FLOWER_FIELDS = (
    Field(4, "species", non_empty_text),
    Field(0, "sepal_length"),
    Field(1, "sepal_width"),
    Field(2, "petal_length"),
    Field(3, "petal_width"),
)
MIN_FIELDS = 5
SPLIT_WEIGHTS = (0.7, 0.3)
SPLIT_NAMES = ("train", "test")
SPLIT_SEED = 1
MAX_DEPTH = 2
MAX_BINS = 32
FOLDS = 5
DEPTHS = 5


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/flower_lines.parquet")


def parse_flower_lines(lines: DataFrame) -> Parsed:
    """Flower records and the data lines that do not parse; row by row, so
    it runs on streams too."""
    narrow = clean_lines(drop_lines_containing(lines.select("file_name", "line_no", "line"), HEADER_TOKEN))
    return parse_delimited(narrow, FLOWER_FIELDS, min_fields=MIN_FIELDS)


def parse_flowers(lines: DataFrame) -> Parsed:
    """``parse_flower_lines`` with copies of a line counted once."""
    parsed = parse_flower_lines(lines)
    return Parsed(parsed.records.distinct(), parsed.rejects.distinct())


def flower_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, line_no, species, sepal_length, ..., petal_width)``."""
    return parse_flowers(_lines(spark, tables_dir)).records


def flower_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines the classifier cannot use, with file name and line number."""
    return parse_flowers(_lines(spark, tables_dir)).rejects


def count_species(records: DataFrame) -> DataFrame:
    """``species``, its ``n`` rows and its index ``indexed``: the most frequent
    species is 0.0, and ties go by text. Only the counts are ordered."""
    counts = group_count(records, ["species"])
    place = F.row_number().over(Window.orderBy(F.col("n").desc(), "species")) - 1
    return counts.select("species", place.cast("double").alias("indexed"), "n")


def indexed_flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with ``indexed``, the species index over all records."""
    records = flower_records(spark, tables_dir)
    return records.join(count_species(records).drop("n"), "species")


def flower_species_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per species and its index (most frequent first, ties by text)."""
    return count_species(flower_records(spark, tables_dir))


def flower_index_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the species index with each measurement."""
    return target_correlations(indexed_flowers(spark, tables_dir), "indexed", MEASURES)


def flower_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part, train (70%) or test (30%), of every record."""
    keys = parse_flower_lines(_lines(spark, tables_dir)).records.select(*LINE_KEY).distinct()
    return assign_parts(keys, SPLIT_WEIGHTS, SPLIT_NAMES, LINE_KEY, SPLIT_SEED)


def flower_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species index and ordered measurement list of every record."""
    return indexed_flowers(spark, tables_dir).select(
        "file_name", "line_no", F.col("indexed").alias("label"), feature_array(MEASURES).alias("features")
    )


@dataclass(frozen=True)
class TreeRun:
    """One run of the classification job."""

    model: DecisionTreeClassificationModel | None  # None without training records
    labels: list[str]
    scored: DataFrame  # every record with part, species and predicted


def fit_tree(train: DataFrame, max_depth: int = MAX_DEPTH) -> DecisionTreeClassificationModel | None:
    """The species tree over indexed training records; None without any."""
    if train.isEmpty():
        return None
    vectors = assemble_features(train, MEASURES).withColumnRenamed("indexed", "label")
    return tree_fit(vectors, max_depth=max_depth, max_bins=MAX_BINS, seed=SPLIT_SEED)


def predict_species(model: DecisionTreeClassificationModel | None, labels: list[str], df: DataFrame) -> DataFrame:
    """Adds the tree's ``prediction``, ``class_shares`` and ``predicted`` species
    text; NULL where there is no tree."""
    if model is None:
        nothing = {"class_shares": "array<double>", "prediction": "double", "predicted": "string"}
        return df.withColumns({c: F.lit(None).cast(kind) for c, kind in nothing.items()})
    scored = tree_predict(model, assemble_features(df, MEASURES))
    scored = scored.withColumn("class_shares", vector_to_array("probability")).drop("features", "rawPrediction", "probability")
    return decode_labels(scored, {"prediction": "predicted"}, labels)


def run_classification(spark: SparkSession, tables_dir: str) -> TreeRun:
    """Index species over all records, split 70/30, fit on the training
    part and predict every record.

    The parsed records are staged for the passes of the fit (label counts,
    split candidates, binning); scoring reads the records afresh.
    """
    records = flower_records(spark, tables_dir)
    split = part_column(SPLIT_WEIGHTS, SPLIT_NAMES, LINE_KEY, SPLIT_SEED)
    with fit_input(records, "flower-records") as staged:
        indexed, indexer = index_labels(staged, "species", "indexed")
        model = fit_tree(indexed.withColumn("part", split).filter(F.col("part") == "train"))
    labels = list(indexer.labels)
    tagged = indexer.transform(records).withColumn("part", split)
    return TreeRun(model, labels, predict_species(model, labels, tagged))


def flower_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test records with their true and predicted species."""
    run = run_classification(spark, tables_dir)
    return run.scored.filter(F.col("part") == "test").select("file_name", "line_no", "species", "predicted")


def flower_tree_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of nodes and depth of the job's fitted tree; no row without one."""
    run = run_classification(spark, tables_dir)
    sizes = [] if run.model is None else [tree_size(run.model)]
    return spark.createDataFrame(sizes, "num_nodes int, depth int")


def flower_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test records predicted as their own species."""
    return classification_accuracy(flower_tree(spark, tables_dir), "species", "predicted")


def flower_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test records per (true species, predicted species)."""
    return confusion_matrix(flower_tree(spark, tables_dir), "species", "predicted")


def flower_tree_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of one run of the classification job, as ``(metric, value)``:
    training and test row counts, test accuracy, and the tree's node count
    and depth. Counts and accuracy come from one aggregation."""
    run = run_classification(spark, tables_dir)
    is_train = F.col("part") == "train"
    is_test = F.col("part") == "test"
    hit = F.when(is_test, F.when(F.col("species") == F.col("predicted"), 1.0).otherwise(0.0))
    metrics = run.scored.agg(
        F.count(F.when(is_train, 1)).cast("double").alias("train_rows"),
        F.count(F.when(is_test, 1)).cast("double").alias("test_rows"),
        F.avg(hit).alias("accuracy"),
    ).unpivot([], ["train_rows", "test_rows", "accuracy"], "metric", "value")
    nodes, depth = (None, None) if run.model is None else map(float, tree_size(run.model))
    size = spark.createDataFrame([("num_nodes", nodes), ("depth", depth)], "metric string, value double")
    return metrics.unionByName(size)


def flower_tree_predict_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree fitted on all records, applied to every record: its leaf's
    class shares (in label-index order), the predicted index and species."""
    records = flower_records(spark, tables_dir)
    with fit_input(records, "flower-records") as staged:
        indexed, indexer = index_labels(staged, "species", "indexed")
        model = fit_tree(indexed)
    labels = list(indexer.labels)
    scored = predict_species(model, labels, indexer.transform(records))
    return scored.select(
        "file_name",
        "line_no",
        "species",
        "class_shares",
        "prediction",
        "predicted",
    )


def flower_depth_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep the species tree should be: for each depth limit from 1 to 5 the
    number of records predicted and the share of them predicted right, by
    five-fold cross-validation. The best limit is ``chosen``, the lowest of equals.

    A record's fold follows from its line key and is the same for all depths.
    One deep tree per fold answers for all depths at once. A record that no tree
    can predict, since there are none outside its fold, counts as wrong.
    """
    names = [str(fold) for fold in range(FOLDS)]
    fold = part_column([1] * FOLDS, names, LINE_KEY, SPLIT_SEED)
    with fit_input(flower_records(spark, tables_dir), "flower-records") as staged:
        indexed, _ = index_labels(staged, "species", "indexed")
        folded = indexed.withColumn("fold", fold)
        predicted = F.lit(None).cast("array<double>")
        for name in names:
            model = fit_tree(folded.where(F.col("fold") != name), DEPTHS)
            if model is not None:
                predicted = F.when(F.col("fold") == name, predictions_by_depth(model, MEASURES, DEPTHS)).otherwise(predicted)
        right = [F.avg(F.when(F.get("predicted", F.lit(d)) == F.col("indexed"), 1.0).otherwise(0.0)).alias(str(d)) for d in range(DEPTHS)]
        found = folded.select("indexed", predicted.alias("predicted")).agg(F.count("*").alias("n"), *right).first()
    best = max(range(DEPTHS), key=lambda d: (found[str(d)] or 0, -d))
    rows = [(d + 1, found["n"], found[str(d)], d == best) for d in range(DEPTHS)] if found["n"] else []
    return spark.createDataFrame(rows, "depth int, n bigint, accuracy double, chosen boolean")
