"""Files that repeat others, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from tabulon.plans import landed_files


def repeats(files: dict[str, Counter]) -> set[tuple[str, str, int]]:
    """Every file that repeats another, its original and its number of records."""
    found = set()
    for name, mine in files.items():
        originals = [
            (-other.total(), there)
            for there, other in files.items()
            if there != name and mine <= other and (other.total() > mine.total() or there < name)
        ]
        if originals:
            found.add((name, min(originals)[1], mine.total()))
    return found


def test_repeated_files_equal_all_pairs(spark):
    draw = random.Random(3)
    # Record texts made up for the test.
    files = {f"f{i:02}": Counter(draw.choices("abcdefgh", k=draw.randint(1, 9))) for i in range(60)}
    files |= {f"s{i:02}": Counter("abcdefghij"[: i + 1] * 3) for i in range(10)}
    files |= {"t1": Counter("xyz"), "t2": Counter("xyzz"), "t0": Counter("xyz"), "u": Counter("xyyz"), "v": Counter("xq" * 5), "w": Counter("xz")}
    rows = [("a", name, text) for name, texts in files.items() for text in texts.elements()]
    rows += [("b", "t1", "x"), ("b", "other", "x")]
    found = landed_files.repeated_files(spark.createDataFrame(rows, "data_set string, file_name string, line string")).collect()
    assert {(r.file_name, r.original, r.records) for r in found if r.data_set == "a"} == repeats(files)
    assert [tuple(r) for r in found if r.data_set == "b"] == [("b", "t1", "other", 1)]
    assert len(found) == len(repeats(files)) + 1


def test_no_records_repeat_nothing(spark):
    assert landed_files.repeated_files(spark.createDataFrame([], "data_set string, file_name string, line string")).isEmpty()


def test_only_files_that_may_hold_all_are_compared(spark, monkeypatch):
    compared = []

    def counted(pairs, texts, holding_all=landed_files._holding_all):
        compared.extend((r.file_name, r.original) for r in pairs.collect())
        return holding_all(pairs, texts)

    monkeypatch.setattr(landed_files, "_holding_all", counted)
    # Record texts made up for the test. Each of the first file's also stands in a larger file, but none holds them all.
    files = {"a": range(40), "b": range(-60, 20), "c": range(20, 100), "d": range(20, 60)}
    rows = [("a", name, f"text {n}") for name, texts in files.items() for n in texts]
    found = landed_files.repeated_files(spark.createDataFrame(rows, "data_set string, file_name string, line string")).collect()
    assert [tuple(r) for r in found] == [("a", "d", "c", 40)]
    assert compared == [("d", "c")]


def test_texts_are_read_once_to_compare_files(spark, scratch):
    # Record texts made up for the test, as the numbers that tell them. "a" and "c" lack the second 2 of "b".
    files = {"a": [1, 2, 3, 3, 4], "b": [2, 2], "c": [1, 2, 3], "d": [3, 3, 4], "e": [1, 9]}
    rows = [("x", name, n, -n) for name, numbers in files.items() for n in numbers]
    spark.createDataFrame(rows, "data_set string, file_name string, text long, text_more long").write.parquet(f"{scratch}/texts")
    pairs = [("x", "b", "a", 5), ("x", "c", "a", 5), ("x", "d", "a", 5), ("x", "e", "a", 5), ("x", "b", "c", 3)]
    pairs = spark.createDataFrame(pairs, "data_set string, file_name string, original string, original_records long")
    whole = landed_files._holding_all(pairs, spark.read.parquet(f"{scratch}/texts"))
    assert whole._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    assert sorted(map(tuple, whole.collect())) == [("x", "c", "a", 5), ("x", "d", "a", 5)]
