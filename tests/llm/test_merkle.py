"""Manifests against a plain Merkle tree. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tabulon.llm import merkle

COLUMNS = ("doc_id", "text")
SCHEMA = "doc_id long, text string, lang string, leaf string, tree string, node string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1])))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for every leaf the digests beside its path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at - at % fanout :][:fanout]
            paths[i].append(("".join(run[: at % fanout]), "".join(run[at % fanout + 1 :])))
            places[i] = at // fanout
        nodes = [sha("".join(nodes[at : at + fanout])) for at in range(0, len(nodes), fanout)]
    return nodes[0], paths


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    rows = [(i * 7 % 1009, f"té{i} " * (i % 4), lang, "x", None, "y") for lang, n in sizes.items() for i in range(n)]
    rows[0] = (rows[0][0], None, *rows[0][2:])
    return rows


# With runs of two a block has eight leaves, so that blocks swap over several rounds.
@pytest.mark.parametrize(
    "sizes, fanout",
    [({"en": 1}, 8), ({"en": 9, None: 1, "é": 8}, 8), ({"en": 150, "de": 8, "fr": 17, None: 3, "": 65}, 2), ({"en": 1000, "de": 28}, 3)],
)
def test_manifest_equals_a_plain_tree(spark, sizes, fanout):
    rows = rows_of(sizes)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r for r in rows if r[2] == g), key=lambda r: r[0]) for g in groups}
    tops = {g: climb([leaf(r) for r in trees[g]], fanout) for g in groups}
    root, above = climb([tops[g][0] for g in groups], fanout)
    expected = {
        (g, r[0]): (leaf(r), tops[g][0], root, path + above[i])
        for i, g in enumerate(groups)
        for r, path in zip(trees[g], tops[g][1], strict=True)
    }
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(docs, COLUMNS, keep=["lang"], fanout=fanout)
    checked = found.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(checked) == len(rows)
    for r in checked:
        assert (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) == expected[r.lang, r.doc_id]
        assert r.folded == r.root


def test_a_changed_value_no_longer_fits(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    present = merkle.leaf_digest(F.col("doc_id"), F.when(F.col("doc_id") == 7, "Text 7").otherwise(F.col("text")))
    found = merkle.manifest(docs.withColumn("present", present), COLUMNS, keep=["present"])
    fits = {r.doc_id: r.fits for r in found.withColumn("fits", merkle.folded(F.col("present"), F.col("proof")) == F.col("root")).collect()}
    assert [i for i, fit in fits.items() if not fit] == [7]


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(None, "a", "en"), (None, "a", "en"), (1, None, None), (1, "b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = merkle.manifest(docs, COLUMNS).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 4 and all(r.folded == r.root for r in found)
    assert merkle.manifest(docs.limit(0), COLUMNS).collect() == []


def test_values_do_not_run_into_each_other(spark):
    one = spark.range(1).select(*[merkle.leaf_digest(*map(F.lit, v)).alias(n) for n, v in {"x": ("ab", "c"), "y": ("a", "bc"), "z": ("abc", None)}.items()])
    assert len(set(one.first())) == 3
