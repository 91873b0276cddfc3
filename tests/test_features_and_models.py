"""Z-scores, label indexing, and the three models on planted data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators.classification import classification_accuracy, confusion_matrix, predictions_by_depth, tree_fit, tree_predict, tree_size
from tabulon.operators.features import assemble_features, decode_labels, index_labels, standardize
from tabulon.operators.regression import coefficient_rows, linreg_fit, linreg_predict, regression_r2


def test_zscores_use_sample_deviation_and_nan_for_constants(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "k int, a double, b double")
    z, stats = standardize(df, ["a", "b"])
    rows = sorted(z.collect(), key=lambda r: r["k"])
    assert [r["a"] for r in rows] == [-1.0, 0.0, 1.0]
    assert all(math.isnan(r["b"]) for r in rows)
    assert stats == {"a": (2.0, 1.0), "b": (5.0, 0.0)}


def test_label_index_by_falling_frequency_then_text(spark):
    df = spark.createDataFrame([("z",), ("b",), ("a",), ("m",), ("m",)], "s string")
    indexed, model = index_labels(df, "s", "i")
    assert list(model.labels) == ["m", "a", "b", "z"]
    back = decode_labels(indexed, {"i": "s2"}, model.labels)
    assert all(r["s"] == r["s2"] for r in back.collect())


def test_least_squares_recovers_an_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(10)], "x double, y double")
    model = linreg_fit(df, ["x"], "y")
    terms = dict(coefficient_rows(model, ["x"]))
    assert math.isclose(terms["x"], 2.0, rel_tol=1e-9)
    assert math.isclose(terms["intercept"], 1.0, rel_tol=1e-9, abs_tol=1e-9)
    scored = linreg_predict(model, df, ["x"]).withColumnRenamed("y", "label")
    assert math.isclose(regression_r2(scored).first()["r2"], 1.0, rel_tol=1e-12)


def test_r2_is_null_for_a_constant_label_or_no_rows(spark):
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    assert regression_r2(df).first()["r2"] is None
    assert regression_r2(df.limit(0)).first()["r2"] is None


def test_tree_separates_three_ranges(spark):
    rows = [(float(c), float(10 * c + i % 3), float(i % 5)) for c in range(3) for i in range(30)]
    df = spark.createDataFrame(rows, "label double, x double, noise double")
    data = assemble_features(df, ["x", "noise"])
    model = tree_fit(data, max_depth=2)
    assert tree_size(model) == (5, 2)
    scored = model.transform(data)
    assert classification_accuracy(scored).first()["accuracy"] == 1.0
    assert confusion_matrix(scored, "label", "prediction").count() == 3


def plain_silhouette(x, cluster):
    """By comparing all pairs."""
    scores = []
    squares = ((x[:, None] - x[None]) ** 2).sum(-1)
    for i, own in enumerate(cluster):
        others = [squares[i, cluster == c].mean() for c in set(cluster) - {own}]
        mates = (cluster == own).sum() - 1
        a, b = squares[i, cluster == own].sum() / max(mates, 1), min(others)
        scores.append((b - a) / max(a, b) if mates and max(a, b) else 0.0)
    return float(np.mean(scores))


def test_upper_levels_of_a_deep_tree_are_the_shallower_trees(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(0, 1, (600, 2))
    label = (x[:, 0] > 0) + (x[:, 1] > 0.3) * (x[:, 0] > -0.5) + (draw.random(600) > 0.9)
    df = spark.createDataFrame([(float(a), float(b), float(y)) for (a, b), y in zip(x, label, strict=True)], "a double, b double, label double")
    vectors = assemble_features(df, ["a", "b"])
    deep = tree_fit(vectors, max_depth=4)
    found = vectors.withColumn("levels", predictions_by_depth(deep, ["a", "b"], 5))
    for depth in range(1, 6):
        tree = tree_fit(vectors, max_depth=min(depth, 4))
        differ = tree_predict(tree, found).where(F.get("levels", F.lit(depth - 1)) != F.col("prediction"))
        assert differ.isEmpty()
    only = tree_fit(vectors.where("label = 1"), max_depth=3)
    assert df.select(predictions_by_depth(only, ["a", "b"], 3).alias("p")).distinct().collect() == [([1.0] * 3,)]
