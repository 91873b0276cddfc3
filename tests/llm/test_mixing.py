"""Mixes against plain counting. All documents are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from tabulon.llm import mixing

WEIGHTS = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    sizes = [("a", draw.randint(0, 40)) for _ in range(300)] + [("b", 9), ("b", 2000), ("c", 0), (None, 70), (None, 1)]
    rows = [(i, s, " \n".join(["wörd"] * n) if n else draw.choice([None, "", " \t"]), "x", "y") for i, (s, n) in enumerate(sizes)]
    rows += [(1000 + i, "d", "one two three", "x", None) for i in range(2000)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, words string, shard string").repartition(4)


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")


def plain_targets(words: dict, share: float, repeats: int) -> dict:
    full: set = set()
    while True:
        left = share * sum(words.values()) - sum(repeats * words[s] for s in full)
        level = left / (sum(WEIGHTS[s] for s in words if s not in full) or 1)
        more = {s for s in words if s not in full and level * WEIGHTS[s] > repeats * words[s]}
        if not more:
            return {s: repeats * words[s] if s in full else level * WEIGHTS[s] for s in words}
        full |= more


@pytest.mark.parametrize("share, repeats", [(1.5, 2), (0.2, 1), (2.5, 3)])
def test_words_come_to_the_targets(docs, weights, share, repeats):
    mix = mixing.mix_sources(docs, weights, share=share, repeats=repeats, block_words=200, shard_words=1500)
    size = {r.doc_id: (r.source, len((r.text or "").split())) for r in docs.collect()}
    words = Counter()
    for source, n in size.values():
        words[source] += n
    targets = plain_targets(words, share, repeats)
    taken, counted = Counter(), mix.documents.collect()
    assert len(counted) == len(size)
    for r in counted:
        source, n = size[r.doc_id]
        assert (r["size"], r.source_size) == (n, words[source]) and r.taken <= repeats * n
        assert r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets)

    pieces = mix.pieces.collect()
    spans, places, by_doc = defaultdict(list), defaultdict(list), Counter()
    for p in pieces:
        spans[p.doc_id, p["pass"]].append((p.start, p.start + p.words))
        places[p.shard].append(p.place)
        by_doc[p.doc_id] += p.words
    assert all(a[1] <= b[0] for s in spans.values() for a, b in zip(sorted(s), sorted(s)[1:], strict=False))
    assert all(max(end for _, end in s) <= size[doc][1] for (doc, _), s in spans.items())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {r.doc_id: r.taken for r in counted if r.taken} == by_doc


def test_reruns_agree_on_any_partitioning(docs, weights):
    first, second = (
        sorted(map(tuple, mixing.mix_sources(d, weights, block_words=200, shard_words=1500).documents.collect())) for d in (docs, docs.repartition(7))
    )
    assert first == second


def test_draws_have_the_chances_of_drawing_without_replacement(spark):
    draws, marked, others, drawn = 20_000, 30, 50, 20
    number = mixing.hypergeometric(F.lit(marked), F.lit(others), F.lit(drawn), F.rand(1))
    found = {r.x: r["count"] for r in spark.range(draws).select(number.alias("x")).groupBy("x").count().collect()}
    for x in range(4, 12):
        expected = draws * comb(marked, x) * comb(others, drawn - x) / comb(marked + others, drawn)
        assert abs(found[x] - expected) < 5 * expected**0.5


@pytest.mark.parametrize("shards", [1, 2, 7, 300])
def test_quotas_add_up_in_every_shard(spark, shards):
    quotas = {"a": 5000, "b": 3, None: 777, "c": 1}
    dealt = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source string, quota long"), shards).collect()
    sources, sums = Counter(), Counter()
    for r in dealt:
        sources[r.source] += r.quota
        sums[r.shard] += r.quota
        assert r.quota > 0
    assert sources == quotas and set(sums) == set(range(shards))
    assert max(sums.values()) - min(sums.values()) <= 1


def test_no_words_and_no_documents(docs, weights):
    empty = mixing.mix_sources(docs.where("source = 'c'"), weights)
    assert [(r.target, r.taken) for r in empty.documents.collect()] == [(0, 0)] and empty.pieces.isEmpty()
    assert mixing.mix_sources(docs.limit(0), weights).documents.isEmpty()
