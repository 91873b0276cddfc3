"""The corpus operators against brute force and exact round trips.

All texts, pages and vectors here are made up for the tests. They include
nulls, empty and long texts, ties, rows repeated in full, and further columns
whose names clash with those of the results.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import byte_pairs, exact_dedup, licences, near_texts, near_vectors, packing, recurrent, sharding, toxicity, url_rules, web_archive

SCHEMA = "doc_id long, text string, kept string, node string, bucket string"
WORDS = "red blue green stone river cloud seven eight nine walk talk run".split()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    long = " ".join(draw.choices(WORDS, k=400))
    near = [long.replace("stone river", "river stone", n) for n in range(1, 4)]
    odd = [None, "", " \n\t ", "one", "One", "two words", "two  words\n", "x" * 40_000, long, *near, "née à l'été\u2003¿qué? 北京 don't"]
    rows = list(enumerate(odd)) + [(len(odd) + i, " ".join(draw.choices(WORDS, k=draw.randint(1, 60)))) for i in range(40)]
    return rows + [(8, long)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_shards_move_only_into_the_new_one(docs, texts):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == len(texts)
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert (r["size"], r.text_crc32) in {(len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts if i == r.doc_id}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_keep_the_longest_and_then_the_smallest_key(docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups["".join((t or "").split(" ")).translate(dict.fromkeys(range(9, 14)))].append((-len(t or ""), i))
    found = exact_dedup.find_copies(docs, fan_in=2).collect()
    assert len(found) == len(texts)
    best = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[1], len(v)) for k, v in groups.items()}
    assert all((r.keep_id, r.group_size) == best[r.text_sha256] and r.kept == (r.doc_id == r.keep_id) for r in found)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(k for k, _ in best.values())


@pytest.mark.parametrize("size, percent", [(3, 85), (2, 50)])
def test_near_copies_equal_all_pairs(docs, texts, size, percent):
    sets = {i: near_texts.words_of(t) for i, t in texts}
    sets = {i: {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set() for i, w in sets.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_texts.find_near_copies(docs, size, percent).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    left = near_texts.drop_near_copies(docs, size, percent)
    assert {r.doc_id for r in left.collect()} == {i for i in sets if component[i] == i}


def test_crowded_bands_lose_no_link(spark, monkeypatch):
    """Many texts share a passage; some of them are near copies of each other."""
    monkeypatch.setattr(near_texts, "CROWD", 1)
    draw = random.Random(3)
    passage = " ".join(draw.choices(WORDS, k=60))
    rows = []
    for i in range(0, 60, 2):
        own = " ".join(f"{draw.choice(WORDS)}{i}" for _ in range(30))
        rows += [(i, f"{passage} {own}"), (i + 1, f"{passage} {own} end")]
    found = near_texts.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_pairs_just_above_the_threshold_among_many_just_below(spark):
    """All texts share a passage and are 82 % alike; those of a pair are 86 % alike."""
    passage = " ".join(f"p{n}" for n in range(300))
    rows = [(i, " ".join([passage, *(f"both{i // 2}x{n}" for n in range(8)), *(f"own{i}x{n}" for n in range(24))])) for i in range(400)]
    found = near_texts.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


@pytest.mark.parametrize("known", [[], [1, 2, 3, 4, 5, 90]])
def test_scores_of_differences_decide_a_pair(known):
    """Similarity follows from the differences from any core."""
    draw = random.Random(9)
    known, counts = np.array(known, np.uint64), np.array([9, 4, 8, 10, 6, 2][: len(known)])
    for _ in range(300):
        a, b = (np.unique(np.array(draw.sample(range(14), draw.randint(1, 12)), np.uint64)) for _ in range(2))
        (parts_a, score_a), (parts_b, score_b) = (near_texts.differences(x, known, counts, 10, 60) for x in (a, b))
        shared = len(set(parts_a.tolist()) & set(parts_b.tolist()))
        alike = 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b))
        assert (score_a + score_b + 2 * 160 * shared >= 0) == alike


def test_pairs_to_confirm_grow_with_the_texts_not_with_their_square(spark, monkeypatch):
    """Twice as many texts that share most of a passage, nearly all just below the threshold."""
    confirmed, pairs = near_texts.NearTexts.confirmed, []

    def count(search, given):
        pairs[-1] += given.count()
        return confirmed(search, given)

    monkeypatch.setattr(near_texts.NearTexts, "confirmed", count)
    passage = [f"p{n}" for n in range(300)]
    for texts in (400, 800):
        pairs.append(0)
        rows = [(i, " ".join([*passage, *(f"both{i // 2}x{n}" for n in range(8)), *(f"own{i}x{n}" for n in range(24))])) for i in range(texts)]
        found = near_texts.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}
    assert pairs[1] < 3 * pairs[0] < 60 * 400


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 8)
    monkeypatch.setattr(near_vectors, "TILE", 16)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 20))
    good = np.concatenate([base, base[:30] + draw.normal(size=(30, 20)) * 0.25, base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 20, [float("nan")] + [1.0] * 19, [None] + [1.0] * 19, [float("inf")] + [1.0] * 19, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = np.arange(len(good))
    for _ in component:
        component = np.array([component[n].min() for n in near])
    assert [(found[i].n_links, found[i].component_id) for i in range(len(good))] == [(n.sum() - 1, c) for n, c in zip(near, component, strict=True)]
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_cells_bring_near_vectors_together_once_and_share_out_guests():
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1200, 64))
    vectors[600:] = vectors[:600] + draw.normal(size=(600, 64)) * 0.2
    turned = near_vectors.rotated(vectors)
    for cuts, blocks in ((0, 2), (1, 2), (4, 2), (4, 8), (6, 4)):
        budget = 0.1 / blocks
        for block in near_vectors.split(turned, blocks):
            rows, cell, home = near_vectors.cells(block, cuts, budget, 64**-0.5)
            assert sorted(rows[home]) == list(range(len(block)))
            own = dict(zip(rows[home], cell[home], strict=True))
            found = set(zip(rows, cell, strict=True))
            near = np.flatnonzero(((block[:600] - block[600:]) ** 2).sum(axis=1) <= budget)
            assert len(near) and all(own[a] == own[a + 600] or ((a, own[a + 600]) in found) != ((a + 600, own[a]) in found) for a in near)
            if cuts == 4:
                assert np.bincount(cell).max() < 0.7 * len(block)


def test_full_vectors_are_sent_only_where_they_have_a_close_one(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 16)
    staged = []

    def stage(work, df, write=near_vectors.Workspace.stage):
        staged.append(write(work, df))
        return staged[-1]

    monkeypatch.setattr(near_vectors.Workspace, "stage", stage)
    vectors = np.random.default_rng(4).normal(size=(80, 64))
    vectors[7] = vectors[60] * 1.5 + 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_vectors.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.component_id) for r in found if r.n_links) == [(7, 7), (60, 7)]
    assert next(df for df in staged if "tile" in df.columns).select("row").distinct().count() == 2


def test_few_cells_have_few_blocks():
    assert near_vectors.block_count(64, 0, 0.95) == near_vectors.block_count(64, 3, 0.95) == 2
    assert near_vectors.block_count(64, 10, 0.95) == 8


def test_byte_pairs_equal_the_plain_codec_for_every_leaf(texts, ranks):
    codec = byte_pairs.BytePairs(ranks)
    for _, text in texts:
        whole = codec.plain(text or "")
        for leaf in (1, 7, 100):
            if len(text or "") < 5000 or leaf == 100:
                assert (codec.encode(text or "", leaf) == whole).all()
        assert codec.decode(whole, 3 if len(whole) < 5000 else 999) == (text or "").encode()


def test_encoded_documents_decode_to_their_texts(docs, texts, ranks):
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.bytes)) for r in rows) == sorted((i, (t or "").encode()) for i, t in texts)


def test_packing_places_every_token_once(docs, texts, ranks):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, ranks, length=64).collect()
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].add((r.start, r.length, r.ids_crc32))
        assert (len(r.ids), zlib.crc32(r.ids)) == (4 * r.length, r.ids_crc32)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert pieces[i] == {(s, len(ids[s : s + 64]), zlib.crc32(ids[s : s + 64].tobytes())) for s in range(0, len(ids), 64)}
    for own in sequences.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64


def test_first_fit_takes_the_first_sequence_with_room():
    sizes = np.array(sorted(np.random.default_rng(2).integers(1, 50, 300), reverse=True))
    room, expected = [], []
    for size in sizes:
        at = next((i for i, free in enumerate(room) if free >= size), len(room))
        room += [50] * (at == len(room))
        expected.append((at, 50 - room[at]))
        room[at] -= size
    assert list(zip(*packing.first_fit(sizes, 50), strict=True)) == expected


def test_dropping_copies_keeps_columns_of_any_name(spark):
    # Rows made up for the test: one is repeated in full, one is a shorter copy.
    rows = [(1, "a  b", "p", "k"), (1, "a  b", "p", "k"), (2, "ab", "q", "k"), (3, None, "r", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _digest string, _key string")
    assert sorted(tuple(r) for r in exact_dedup.drop_copies(docs).collect()) == [rows[0], rows[3]]


def test_archives_are_read_by_tasks_of_bounded_size(spark, monkeypatch):
    pages = spark.range(200).selectExpr("id as page_id", "'http://a.example/' as url", "repeat(sha2(string(id), 256), 9) as html")
    index, folder = web_archive.archive_pages(pages, "2026-01-01T00:00:00Z")
    monkeypatch.setattr(web_archive, "TASK_BYTES", 20_000)
    found = web_archive.read_records(index, folder)
    size = sum(r.length for r in index.select("length").collect())
    assert found.rdd.getNumPartitions() == 1 + size // 20_000 > 2
    assert sorted((int(r.page), bytes(r.payload).decode()) for r in found.collect()) == sorted((r.page_id, r.html) for r in pages.collect())


def test_archives_give_back_every_page(spark, scratch):
    body = "<p>same page</p>" * 10
    pages = [(1, "http://a/\r\nx", body), (2, None, body), (3, "b", None), (4, "b", "short"), (5, "b", "short"), (6, "ü", "é" * 90), (None, "c", body)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index, folder = web_archive.archive_pages(df, "2026-01-01T00:00:00Z")
    rows = {r.page: r for r in web_archive.read_records(index, folder).collect() if r.page}
    assert {int(k): (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("response", None), 2: ("revisit", "1"), **dict.fromkeys((3, 4, 5, 6), ("response", None))}
    for page, _, html in pages[:-1]:
        row, payload = rows[str(page)], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload is None if page == 2 else bytes(row.payload) == payload
    chosen = web_archive.read_records(index.where("page = '6'"), folder).collect()
    assert [bytes(r.payload).decode() for r in chosen] == ["é" * 90]


def test_url_rules_take_the_longest_that_fits(spark):
    rules = [url_rules.Rule("allow", "com/"), url_rules.Rule("block", "example.com/en/"), url_rules.Rule("allow", "www.example.com/en/"), url_rules.Rule("block", "org/a*z")]
    cases = {
        "http://WWW.Example.com/en/1?x": "www.example.com/en/", "http://m.example.com/en/": "example.com/en/", "http://notexample.com/en/": "com/",
        "http://example.com/EN/": "com/", "http://example.com": None, "http://x.org/abcz1": "org/a*z", "http://x.org/b": None, "example.com/en/": None, "": None, "a://b://com/": None,
    }
    df = spark.createDataFrame([(i, u) for i, u in enumerate(cases)] + [(99, None)], "page_id long, url string")
    rows = {r.page_id: r for r in url_rules.judge_urls(df, rules).collect()}
    assert [rows[i].rule for i in range(len(cases))] == list(cases.values())
    assert (rows[99].host, rows[99].path, rows[99].verdict) == ("", "", "allow")
    assert url_rules.judge_urls(df, []).where("rule is null").count() == len(rows)


def test_licence_notices_are_found_in_any_line(spark):
    notices = {
        "Some text.\nreleased under the MIT license\nMore.": ["MIT"],
        "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": ["Apache-2.0"],
        "This work is licensed under the GNU\nGeneral Public License, version 3.\n\nNext part": ["GPL-3.0"],
        "He has a license to drive.": [], "": [], None: [],
    }
    df = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    rows = licences.find_licences(df).orderBy("doc_id").collect()
    assert [[n.licence for n in r.notices] for r in rows] == list(notices.values())


def test_licence_notices_are_found_within_longer_lines(spark):
    filler = "river stone cloud " * 200
    notices = {
        "Copyright 2020 Ann Example. Released under the MIT License.": ["MIT"],
        f"{filler}this text is released under the MIT License and {filler}": ["MIT"],
        f"{filler}Licensed under CC BY 4.0. {filler}Released under the MIT License. {filler}": ["CC-BY-4.0", "MIT"],
        f"{filler}\nThis work is licensed under the GNU\nGeneral Public License, version 3.\n{filler}": ["GPL-3.0"],
        f"{filler}He has a license to drive. {filler}": [],
    }
    df = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    rows = licences.find_licences(df).orderBy("doc_id").collect()
    assert [[n.licence for n in r.notices] for r in rows] == list(notices.values())


def test_similar_licences_are_told_apart(spark):
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        header.format("General", "2"): ["GPL-2.0"], header.format("General", "3"): ["GPL-3.0"], header.format("Lesser General", "2.1"): ["LGPL-2.1"],
        header.format("Lesser General", "3"): ["LGPL-3.0"], header.format("Affero General", "3"): ["AGPL-3.0"],
        "(c) 2020 Ann Example. All rights reserved.": ["All rights reserved"], "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
    }
    df = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    rows = licences.find_licences(df).orderBy("doc_id").collect()
    assert [[n.licence for n in r.notices] for r in rows] == list(notices.values())


def test_gradients_equal_differences():
    model = recurrent.Classifier(3)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    draw = np.random.default_rng(4)
    vectors, at, label = draw.normal(size=(9, 2 * recurrent.WIDTH)), draw.integers(-1, 9, (3, recurrent.WINDOW)), np.array([0.0, 1, 1])

    def loss():
        score = model.scores(model._project(vectors), at).astype(float)
        return np.mean(np.log1p(np.exp(score)) - label * score)

    grads, d_vectors = model.gradients(vectors, at, label)
    checked = [(model.p[name], grads[name]) for name in ("in", "in_bias", "state", "attend", "out", "bias")] + [(vectors, d_vectors)]
    for value, grad in checked:
        for place in draw.integers(0, value.size, 3):
            before = value.flat[place]
            value.flat[place] = before + 1e-2
            up = loss()
            value.flat[place] = before - 1e-2
            down = loss()
            value.flat[place] = before
            assert abs((up - down) / 2e-2 - grad.flat[place]) < 2e-3


def test_long_runs_are_read_to_their_end():
    for length in (40, 41, 60, 61, 105):
        run = "".join(chr(0x4E00 + i) for i in range(length))
        found = recurrent.words_of(f"one {run}")
        assert found[0] == "one" and max(map(len, found)) <= 40
        assert all(any(run[i : i + 20] in word for word in found) for i in range(length - 19))


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(WORDS, k=80) + ["grobian"] * (i % 3 == 0) + draw.choices(WORDS, k=20)), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    tested = [(found[i].predicted, y) for i, _, y in rows if found[i].held_out]
    assert len(tested) > 30 and np.mean([a == b for a, b in tested]) > 0.95
    assert found[900].predicted == found[901].predicted == 0
    assert toxicity.score_documents(docs, labels.limit(0)).where("predicted = 1").isEmpty()


def test_empty_tables_give_empty_results(docs, ranks):
    none = docs.where("false")
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    results = [
        sharding.shard_documents(none, 3), exact_dedup.find_copies(none), exact_dedup.drop_copies(none), near_texts.find_near_copies(none),
        near_vectors.find_near_vectors(vectors), byte_pairs.encode_texts(none, ranks), packing.pack_documents(none, ranks), licences.find_licences(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
