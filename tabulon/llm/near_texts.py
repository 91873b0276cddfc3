"""Near-duplicate texts by HyperMinHash.

A text is the set of its word shingles. Their hashes are dealt to buckets,
and a bucket keeps its smallest hash in 16 bits: the count of leading zeros
and the first bits after them (Yu and Weber, "HyperMinHash: MinHash in
LogLog Space", 2017). An empty bucket borrows the register of another one, so
that short texts are told apart as well as long ones. Texts that agree on a band
of registers are candidates.
The registers then estimate how alike two candidates are, less the agreement
that comes from the short registers alone, and pairs that come near the
threshold are confirmed on their full shingle sets.

Texts with equal sets are one node throughout. In a band that few nodes share
all pairs are candidates. Where many share it, each is compared with one of
them, and after that only pairs from different groups matter. Where these are
still many, as among texts that share most of a passage and are all just below
the threshold, their texts are joined exactly by how they differ from the core,
the shingles that most of them have:

* A set X lacks some shingles of the core and adds others. Two sets share the
  core less what either lacks, plus the differences that they have in common.
* If the sizes alone put a pair above the threshold, they do so, too, for either
  text and the one nearest to the core. So links to that one are enough.
* Any other pair above the threshold has differences in common, and one of them
  is among the rarest of each set (Xiao et al., "Efficient Similarity Joins for
  Near Duplicate Detection", 2008). Only on these are texts joined.

Any core gives the same links, so a sample of the texts may choose it, and no
pair is given up for a band's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.llm.memory import give_back, tidy
from tabulon.llm.workspace import Workspace, bounded

BUCKETS = 128
#: Bits kept after the leading zeros.
MANTISSA = 10
#: For every bucket, the order in which it looks for a register to borrow; its own comes first.
LENDERS = np.stack([np.append(i, draw[draw != i]) for i in range(BUCKETS) for draw in [np.random.default_rng(i).permutation(BUCKETS)]])
#: Registers that candidates share in one band.
BAND = 5
BANDS = BUCKETS // BAND
#: A band gives all pairs of different groups if up to so many nodes are outside one group.
CROWD = 24
#: So many texts of a family show what its core is, and which shingles are common.
SAMPLE = 64
#: Nodes that share a difference are compared in tiles of about so many.
TILE = 2_000
#: A candidate is dropped if its estimate is so many standard errors too low.
ERRORS = 5.0


class WordHashes(dict):
    """Hashes of words, kept for the next texts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """What white space separates, A-Z in lower case."""
    return (text or "").encode().lower().split()


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words; of the whole text if it is shorter."""
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[i : len(each) - size + 1 + i]
    return np.unique(_mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a set of hashes; of an empty set, all the same."""
    least = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (shingles % np.uint64(BUCKETS)).astype(np.intp), shingles >> np.uint64(7))
    filled = least != np.iinfo(np.uint64).max
    least = least[LENDERS[np.arange(BUCKETS), filled[LENDERS].argmax(axis=1)]]
    fraction, exponent = np.frexp(least.astype(np.float64))
    return (((57 - exponent) << MANTISSA) + ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64)).astype("<u2")


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The share of registers in which unrelated sets of ``n`` and ``m`` shingles agree.

    In a bucket the smallest hash of a set, as a part of the range, falls off
    exponentially. Two fall into one register if they lie in the same cell,
    and a cell after k leading zeros is 2 ** -(k + 1 + MANTISSA) wide.
    """
    a, b = np.maximum(n, 1) / BUCKETS, np.maximum(m, 1) / BUCKETS
    edges = 0.5 ** np.arange(40)[:, None]
    falling = np.exp(-(a + b) * edges / 2) - np.exp(-(a + b) * edges)
    return a * b / (a + b) * (falling * edges * 0.5 ** (1 + MANTISSA)).sum(axis=0)


def may_be_alike(left: pd.Series, right: pd.Series, n: pd.Series, m: pd.Series, percent: int) -> np.ndarray:
    """Whether the corrected estimates allow a similarity of ``percent``."""
    a = np.frombuffer(b"".join(left), "<u2").reshape(-1, BUCKETS)
    b = np.frombuffer(b"".join(right), "<u2").reshape(-1, BUCKETS)
    agree = (a == b).mean(axis=1)
    used = np.maximum(BUCKETS * (1 - np.exp(-np.minimum(n, m).to_numpy() / BUCKETS)), 1)
    chance = chance_agreement(n.to_numpy(), m.to_numpy())
    estimate = (agree - chance) / (1 - chance)
    least = percent / 100
    return estimate >= least - ERRORS * np.sqrt(least * (1 - least) / used)


def alike(left: str, right: str, size: int, percent: int) -> bool:
    """Whether the full shingle sets have a Jaccard similarity of ``percent`` or more."""
    sets = []
    for words in (words_of(left), words_of(right)):
        runs = min(size, max(len(words), 1))
        sets.append(set(zip(*(words[i:] for i in range(runs)), strict=False)))
    shared = len(sets[0] & sets[1])
    return bool(shared) and 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared)


def sketch(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``id``, ``n_shingles``, the set's fingerprint ``set_a``, ``set_b`` and its ``registers``."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for content in batch["text"]:
                found = shingle_hashes(words_of(content), size, hashes)
                prints = (int(_mix(found ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2))
                rows.append((len(found), *prints, registers(found).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "registers"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, set_a long, set_b long, registers binary"
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(tidy(make), schema)


def _band(number: int) -> Column:
    return F.substring("registers", 2 * BAND * number + 1, 2 * BAND)


def _in_bands(nodes: DataFrame) -> DataFrame:
    """Each node in all bands: ``bucket`` and ``node``."""
    return nodes.select(F.explode(F.array(*(F.xxhash64(F.lit(i), _band(i)) for i in range(BANDS)))).alias("bucket"), "node")


def differences(shingles: np.ndarray, known: np.ndarray, counts: np.ndarray, drawn: int, percent: int) -> tuple[np.ndarray, int]:
    """How a set differs from the core of its family, rarest differences first,
    and its score.

    ``known`` has shingles in order that several of ``drawn`` texts of the family
    have, and ``counts`` how many; the core is what more than half have. Of two
    sets with ``shared`` common differences, the similarity is ``percent`` or
    more if their scores and ``2 * (100 + percent) * shared`` add up to 0 or more.
    """
    in_core = 2 * counts > drawn
    core = known[in_core]
    lacking = np.isin(core, shingles, invert=True)
    added = np.setdiff1d(shingles, core, assume_unique=True)
    at = np.minimum(np.searchsorted(known, added), max(len(known) - 1, 0))
    seen = np.where(known[at] == added, counts[at], 0) if len(known) else np.zeros(len(added), np.int64)
    found = np.concatenate([added, ~core[lacking]])
    often = np.concatenate([seen, drawn - counts[in_core][lacking]])
    score = (100 + percent) * (len(core) - 2 * int(lacking.sum())) - 2 * percent * len(shingles)
    return found[np.lexsort((found, often))], score


class NearTexts:
    """One search for near-duplicates; see ``find_near_copies``."""

    def __init__(self, docs: DataFrame, size: int, percent: int, key: str, text: str):
        self.work = Workspace(docs.sparkSession, "near-texts")
        self.size, self.percent = size, percent
        self.texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).where("node is not null")
        self.sketches = self.work.stage(sketch(docs, size, key, text))
        known = self.sketches.where("id is not null and n_shingles > 0")
        classes = known.groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("node"), F.first("registers").alias("registers"))
        self.classes = self.work.stage(classes)

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The links among ``pairs`` of nodes ``a`` and ``b``."""
        size, percent = self.size, self.percent
        marks = self.classes.select("node", "registers", "n_shingles")

        @F.pandas_udf("boolean")
        def hopeful(left: pd.Series, right: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
            return pd.Series(may_be_alike(left, right, n, m, percent) if len(left) else [], dtype=bool)

        @F.pandas_udf("boolean")
        def linked(left: pd.Series, right: pd.Series) -> pd.Series:
            found = pd.Series([alike(a, b, size, percent) for a, b in zip(left, right, strict=True)], dtype=bool)
            give_back()
            return found

        def beside(table: DataFrame, end: str) -> DataFrame:
            return table.select(*(F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in table.columns))

        near = pairs.join(beside(marks, "a"), "a").join(beside(marks, "b"), "b")
        likely = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent
        near = near.where(likely).where(hopeful("registers_a", "registers_b", "n_shingles_a", "n_shingles_b"))
        near = self.work.stage(near.select("a", "b"))
        needed = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = self.work.stage(self.texts.join(bounded(needed), "node", "left_semi").dropDuplicates(["node"]))
        whole = near.join(beside(texts, "a"), "a").join(beside(texts, "b"), "b")
        links = self.work.stage(whole.where(linked("text_a", "text_b")).select("a", "b"))
        self.work.discard(texts)
        self.work.discard(near)
        return links

    def _judged(self, members: DataFrame, found: DataFrame | None) -> DataFrame:
        """The members of buckets that hold several components. ``pivot`` is a
        random member, and ``outside`` counts those not in its component."""
        members = self._with_components(members.select("bucket", "node"), found)
        drawn = F.min(F.struct(F.xxhash64("node").alias("draw"), "node", "component")).alias("pivot")
        members = members.join(members.groupBy("bucket").agg(drawn), "bucket")
        outside = F.count_if(F.col("component") != F.col("pivot.component"))
        counts = members.groupBy("bucket").agg(outside.alias("outside")).where("outside > 0")
        return members.join(counts, "bucket")

    def _with_components(self, members: DataFrame, found: DataFrame | None) -> DataFrame:
        if found is None:
            return members.withColumn("component", F.col("node"))
        return members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def _joined(self, pairs: DataFrame, found: DataFrame | None) -> DataFrame:
        """The components after the links among ``pairs`` are added to ``found``."""
        new = self.confirmed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if found is not None:
            new = new.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return components(new, self.work)

    def _families(self, crowded: DataFrame) -> DataFrame:
        """The texts in crowded buckets, and a ``family`` that all texts of a bucket share."""
        nodes = self.work.stage(crowded.select("node", F.col("pivot.node").alias("pivot")).distinct())
        joined = components(nodes.select(F.col("node").alias("a"), F.col("pivot").alias("b")), self.work)
        nodes = nodes.select("node").distinct().join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("family"))
        texts = self.texts.join(bounded(self.work.stage(nodes)), "node").dropDuplicates(["node"])
        return self.work.stage(texts)

    def _differing(self, crowded: DataFrame) -> DataFrame:
        """Every text in a crowded bucket: its ``family``, ``score`` and ``parts``,
        what differs from the family's core (see ``differences``)."""
        size, percent = self.size, self.percent
        texts = self._families(crowded)

        def all_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for batch in batches:
                for family, text in zip(batch["family"], batch["text"], strict=True):
                    yield pd.DataFrame({"shingle": shingle_hashes(words_of(text), size, hashes).view(np.int64)}).assign(family=family)

        kind = texts.schema["node"].dataType.simpleString()
        place = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("node"), "node"))
        drawn = self.work.stage(texts.withColumn("place", place).where(F.col("place") <= SAMPLE).drop("place"))
        counted = drawn.select("family", "text").mapInPandas(tidy(all_shingles), f"shingle long, family {kind}").groupBy("family", "shingle").count().where("count > 1")
        # A null stands for the sample's size, so that a family without common shingles has a row as well.
        counted = counted.unionByName(drawn.groupBy("family").count().withColumn("shingle", F.lit(None).cast("long")))
        known = counted.groupBy("family").agg(F.collect_list(F.when(F.col("shingle").isNotNull(), F.struct("shingle", "count"))).alias("known"), F.max(F.when(F.col("shingle").isNull(), F.col("count"))).alias("drawn"))
        known = self.work.stage(known.select("family", "drawn", F.col("known.shingle").alias("known"), F.col("known.count").alias("counts")))

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes, last, common = WordHashes(), None, ()
            for batch in batches:
                for row in batch.itertuples(index=False):
                    if row.family != last:
                        shingles = np.asarray(row.known, np.int64).view(np.uint64)
                        order = np.argsort(shingles)
                        last, common = row.family, (shingles[order], np.asarray(row.counts, np.int64)[order], row.drawn)
                    parts, score = differences(shingle_hashes(words_of(row.text), size, hashes), *common, percent)
                    yield pd.DataFrame({"node": [row.node], "family": [row.family], "score": [score], "parts": [parts.view(np.int64)]})

        compared = texts.join(known, "family").select("node", "family", "text", "known", "counts", "drawn")
        found = self.work.stage(compared.mapInPandas(tidy(compare), f"node {kind}, family {kind}, score long, parts array<long>"))
        nearest = self.work.stage(found.groupBy("family").agg(F.max(F.struct("score", "node")).alias("nearest")))
        self.work.discard(texts)
        return found.join(bounded(nearest), "family")

    def _differences(self, texts: DataFrame) -> DataFrame:
        """The differences that a text may share first with one above the threshold,
        where several texts have them: ``bucket``, its ``members``, ``node``, ``score``
        and how many differences are ``left`` from this one on."""
        each = 2 * (100 + self.percent)
        need = F.greatest(F.lit(1), F.ceil(-(F.col("score") + F.col("nearest.score")) / each)).cast("int")
        first = F.slice("parts", F.lit(1), F.greatest(F.size("parts") - need + 1, F.lit(0)))
        rows = texts.select("node", "family", "score", F.size("parts").alias("size"), F.posexplode(first).alias("place", "part"))
        rows = self.work.stage(rows.select(F.xxhash64("family", "part").alias("bucket"), "node", "score", (F.col("size") - F.col("place")).alias("left")))
        several = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        return rows.join(several, "bucket")

    def _across(self, members: DataFrame, found: DataFrame) -> DataFrame:
        """All pairs from different components that can be alike and share the bucket's difference first."""
        members = self.work.stage(self._with_components(members, found))
        mixed = members.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
        members = members.join(mixed.select("bucket"), "bucket", "left_semi")
        tiles = F.ceil(F.col("members") / TILE).cast("int")
        left = members.select("bucket", F.pmod(F.xxhash64("node"), tiles).cast("int").alias("tile"), *(F.col(c).alias(f"{c}_a") for c in ("node", "score", "left", "component")))
        right = members.withColumn("tile", F.explode(F.sequence(F.lit(0), tiles - 1)))
        right = right.select("bucket", "tile", *(F.col(c).alias(f"{c}_b") for c in ("node", "score", "left", "component")))
        # The texts share at most what is left of either.
        enough = F.col("score_a") + F.col("score_b") + 2 * (100 + self.percent) * F.least("left_a", "left_b") >= 0
        apart = (F.col("component_a") != F.col("component_b")) & (F.col("node_a") < F.col("node_b"))
        pairs = left.alias("l").join(right.alias("r"), (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.tile") == F.col("r.tile")) & apart & enough)
        return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    def groups(self) -> DataFrame:
        """``node`` and ``component`` of all nodes that are linked to a smaller one."""

        def pairs_of_few(judged: DataFrame) -> DataFrame:
            few = judged.where(F.col("outside") <= CROWD)
            outsiders = few.where("component != pivot.component").select("bucket", F.col("node").alias("b"), F.col("component").alias("_other"))
            return few.join(outsiders, "bucket").where("component != _other").select(F.col("node").alias("a"), "b")

        def stars(members: DataFrame) -> DataFrame:
            return members.select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).where("a != b")

        judged = self.work.stage(self._judged(_in_bands(self.classes), None))
        crowded = judged.where(F.col("outside") > CROWD)
        found = self._joined(pairs_of_few(judged).unionByName(stars(crowded)), None)
        if crowded.isEmpty():
            return found
        # What the pivot has brought together is settled as it is; only the rest is compared further.
        judged = self.work.stage(self._judged(crowded, found))
        crowded = judged.where(F.col("outside") > CROWD)
        if crowded.isEmpty():
            return self._joined(pairs_of_few(judged), found)
        texts = self._differing(crowded)
        by_size = texts.where("score + nearest.score >= 0 and node != nearest.node").select(F.col("nearest.node").alias("a"), F.col("node").alias("b"))
        found = self._joined(pairs_of_few(judged).unionByName(by_size), found)
        return self._joined(self._across(self._differences(texts), found), found)


def find_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` (of distinct runs of
    ``size`` words), ``component_id`` and ``kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` / 100 or more. ``component_id`` is the smallest key that a
    document reaches by links, itself included, and that document is kept. A
    text of fewer than ``size`` words is one shingle; one without words, or
    null, is linked with nothing. Rows that share a key count as one document.
    Rows without a key are linked with nothing, have no component and are kept.
    """
    search = NearTexts(docs, size, percent, key, text)
    groups = search.groups()
    nodes = search.classes.select("n_shingles", "set_a", "set_b", "node").join(groups, "node", "left")
    nodes = nodes.select("n_shingles", "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    joined = search.sketches.drop("registers").join(nodes, ["n_shingles", "set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, all its columns unchanged."""
    dropped = find_near_copies(docs, size, percent, key, text).where("not kept").select(key).distinct()
    return docs.join(bounded(Workspace(docs.sparkSession, "near-copies").stage(dropped)), key, "left_anti").select(docs.columns)
