"""Correlations, moments and keyed random splits."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from tabulon.operators.sampling import assign_parts, train_test_split


def _parts(df):
    return {(r["f"], r["n"]): r["part"] for r in df.collect()}


def test_keyed_split_is_the_same_for_any_partitioning(spark):
    base = spark.range(3000).select(F.concat(F.lit("file-"), (F.col("id") % 7).cast("string")).alias("f"), F.col("id").cast("int").alias("n"))
    splits = [
        _parts(assign_parts(base.repartition(p), [0.7, 0.3], ["train", "test"], ["f", "n"], seed=1))
        for p in (1, 2, 7)
    ]
    assert splits[0] == splits[1] == splits[2]
    test = sum(1 for v in splits[0].values() if v == "test")
    n = len(splits[0])
    assert abs(test - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    other_seed = _parts(assign_parts(base, [0.7, 0.3], ["train", "test"], ["f", "n"], seed=2))
    assert other_seed != splits[0]


def test_split_parts_are_disjoint_and_complete(spark):
    base = spark.range(1000).withColumnRenamed("id", "k")
    a, b = train_test_split(base, [0.9, 0.1], key=["k"])
    ka = {r["k"] for r in a.collect()}
    kb = {r["k"] for r in b.collect()}
    assert not ka & kb and len(ka | kb) == 1000
    r1, r2 = train_test_split(base, [0.5, 0.5], seed=3)
    assert r1.count() + r2.count() == 1000
