"""The trie of all conversations: which ones begin alike, and how far.

A node stands for one sequence of first turns, and its members are the
conversations that begin with it. Training that packs conversations by this
trie reads a shared beginning once.

Most conversations soon go ways of their own, and what only one conversation
has need not be compared. So all beginnings are first counted in a count-min
sketch, a table of counters whose estimates are never too low: an estimate of
one proves that a beginning, and all that follows it, occurs once. These
tails are written where they are. Only the beginnings above them, which may be
shared, are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of counters; the estimate is the smallest of one counter from each.
DEPTH = 3
#: Bytes of a sketch that travel as one row, and sketches merged at a time.
SEGMENT, FAN_IN = 1 << 16, 16
#: At most one node in so many beginnings is frequent, which bounds their number.
FREQUENT = 100_000

NODE = ["a", "b", "depth"]


def _scattered(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads small differences (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _beginnings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each conversation's turns start and end in the batch, and two
    digests for every beginning: all its turns' hashes, each mixed with its
    place, combined by exclusive or."""
    turns = batch.column("turns")
    ends = np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    flat = turns.flatten()
    place = (np.arange(len(flat)) - np.repeat(starts, ends - starts)).astype(np.uint64)
    digests = []
    for name in ("a", "b"):
        mixed = _scattered(flat.field(name).to_numpy(zero_copy_only=False).view(np.uint64) + (place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        running = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(mixed)])
        digests.append(running[1:] ^ np.repeat(running[starts], ends - starts))
    return starts, ends.astype(np.int64), *digests


def _counters(a: np.ndarray, b: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row of the sketch, the counter of every digest."""
    for row in range(DEPTH):
        yield ((a + np.uint64(row) * (b | np.uint64(1))) & np.uint64(width - 1)).astype(np.int64) + row * width


def _sketch(chats: DataFrame, width: int) -> np.ndarray:
    """How often each counter was hit: 0, 1 or 2, which stands for more.

    Each partition counts for itself. Sketches are then merged segment by
    segment in a tree, so that no task holds more than a few segments.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(DEPTH * width, np.uint8)
        for batch in batches:
            _, _, a, b = _beginnings(batch)
            for counter in _counters(a, b, width):
                cells, times = np.unique(counter, return_counts=True)
                hits[cells] = np.minimum(hits[cells] + np.minimum(times, 2), 2)
        for at in range(0, len(hits), SEGMENT):
            yield pa.RecordBatch.from_pydict({"segment": pa.array([at // SEGMENT], pa.int32()), "hits": [hits[at : at + SEGMENT].tobytes()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        hits = sum(np.frombuffer(part, np.uint8) for part in parts["hits"])
        return pd.DataFrame({"segment": parts["segment"].iloc[:1], "node": parts["node"].iloc[:1], "hits": [np.minimum(hits, 2).astype(np.uint8).tobytes()]})

    nodes = chats.rdd.getNumPartitions()
    parts = chats.select("turns").mapInArrow(count, "segment int, hits binary").withColumn("node", F.spark_partition_id())
    while nodes > 1:
        parts = parts.withColumn("node", F.expr(f"cast(node div {FAN_IN} as int)")).groupBy("segment", "node").applyInPandas(merge, "segment int, node int, hits binary")
        nodes = -(-nodes // FAN_IN)
    rows = sorted(parts.select("segment", "hits").collect())
    return np.frombuffer(b"".join(bytes(row.hits) for row in rows), np.uint8)


def _screened(chats: DataFrame, most_counters: int) -> DataFrame:
    """For every conversation its ``length`` and the beginnings that it may
    share, shortest first, each with the words of its last turn."""
    turns = chats.agg(F.sum(F.size("turns"))).first()[0] or 0
    width = max(SEGMENT, min(1 << (2 * turns).bit_length(), most_counters // DEPTH))
    width = 1 << (width.bit_length() - 1)
    sketch = chats.sparkSession.sparkContext.broadcast(_sketch(chats, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends, a, b = _beginnings(batch)
            hits = sketch.value
            once = np.minimum.reduce([hits[c] for c in _counters(a, b, width)]) == 1
            # The next beginning, from each on, that surely occurs once.
            places = np.append(np.where(once, np.arange(len(a)), len(a)), len(a))
            tails = np.minimum(np.minimum.accumulate(places[::-1])[::-1][starts], ends)
            shared = np.repeat(tails, ends - starts) > np.arange(len(a))
            offsets = np.concatenate([[0], np.cumsum(tails - starts)]).astype(np.int32)
            words = batch.column("turns").flatten().field("words").to_numpy(zero_copy_only=False)
            values = pa.StructArray.from_arrays([pa.array(v[shared]) for v in (a.view(np.int64), b.view(np.int64), words)], ["a", "b", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(ends - starts), pa.ListArray.from_arrays(pa.array(offsets), values)], ["key", "length", "shared"]
            )

    kind = chats.schema["key"].dataType.simpleString()
    return chats.mapInArrow(screen, f"key {kind}, length bigint, shared array<struct<a: bigint, b: bigint, words: bigint>>")


def _with_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with the columns of their nodes. The few nodes with very many
    rows are broadcast, so that no task gets all rows of one."""
    frequent = F.col("n_convs") > max(1000, rows.count() // FREQUENT)
    many = F.broadcast(nodes.where(frequent))
    rest = rows.join(many, NODE, "left_anti").join(nodes.where(~frequent), NODE)
    return rows.join(many, NODE).unionByName(rest)


def _end_digests(ends: DataFrame) -> DataFrame:
    """For every node the SHA-256 of the keys that end there, in order and
    joined by commas. Keys stream through; no list of them is ever held."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(node: tuple, state: hashlib._Hash) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], [*node, state.hexdigest()], strict=True))], schema)

        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
        node = state = None
        for batch in batches:
            table = batch.to_pandas()
            for found, keys in table.groupby(NODE, sort=False)["name"]:
                if found != node:
                    if node:
                        yield done(node, state)
                    node, state = found, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(keys).encode())
        if node:
            yield done(node, state)

    dealt = ends.repartition(*NODE).sortWithinPartitions(*NODE, "key")
    return dealt.select(*NODE, F.col("key").cast("string").alias("name")).mapInArrow(digest, "a bigint, b bigint, depth int, ends_sha256 string")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    most_counters: int = 1 << 27,
) -> DataFrame:
    """One row per node of the trie, from the root, which has no turn, down.

    ``conv_id`` is a node's smallest member and, with its ``depth``, names the
    node; ``parent_conv_id`` names its parent, null for the root. ``n_convs``
    counts members and ``n_children`` nodes one turn longer. Over the node's
    subtree, itself included, ``n_leaves`` counts nodes without children, and
    ``saved_tokens`` adds up the words that need not be read again: each
    node's last text, once for every member but one. ``ends_sha256`` covers
    the keys of the members that end at the node.

    Turns go by number, null first, and equal numbers by content. Turns are
    equal in role and text, where null counts as empty. ``conversations`` may
    name further keys, of conversations without turns. Rows without a key
    belong to no conversation. No conversations give no nodes.

    The sketch has twice as many counters a row as there are turns, up to
    ``most_counters`` bytes in all. Beyond that more beginnings are shuffled,
    and the result is the same.
    """
    work = Workspace(turns.sparkSession, "trie")
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    one = F.struct(
        F.col(turn).isNotNull().alias("numbered"),
        F.col(turn).alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("a"),
        F.xxhash64(F.lit(2), *said).alias("b"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"),
    )
    rows = turns.select(F.col(key).alias("key"), one.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).alias("key")), allowMissingColumns=True)
    chats = rows.where("key is not null").groupBy("key").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    chats = work.stage(chats)

    screened = work.stage(_screened(chats, most_counters))
    root = F.array(F.struct(*[F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")]))
    beginnings = work.stage(
        screened.select("key", "length", F.size("shared").alias("last"), F.posexplode(F.concat(root, "shared")).alias("depth", "said")).select(
            "key", "length", "last", "depth", "said.*"
        )
    )
    nodes = work.stage(beginnings.groupBy(*NODE).agg(F.min("key").alias("owner"), F.count("*").alias("n_convs"), F.max("length").alias("longest")))

    # A node's smallest member owns it. What a conversation owns from a depth
    # on is what it adds to the subtree of the node there.
    upwards = Window.partitionBy("key").orderBy(F.desc("depth"))
    owned = F.col("owner") == F.col("key")
    goes_on = (F.col("depth") == F.col("last")) & (F.col("length") > F.col("last"))
    is_leaf = goes_on | (owned & (F.col("longest") == F.col("depth")))

    def number(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0).cast("long")

    paths = work.stage(
        _with_nodes(beginnings, nodes).select(
            "key",
            "length",
            "last",
            *NODE,
            "owner",
            F.lead("owner").over(upwards).alias("parent"),
            number(goes_on | F.coalesce(F.lag(owned).over(upwards), F.lit(False))).alias("child"),
            F.sum(number(is_leaf)).over(upwards).alias("leaves"),
            F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)).over(upwards).alias("saved"),
        )
    )
    shared = paths.groupBy(*NODE).agg(
        F.min("owner").alias("conv_id"),
        F.min("parent").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    nothing = F.sha2(F.lit(""), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    ends = _end_digests(paths.where("length = depth"))
    shared = shared.join(ends, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))

    tails = paths.where("depth = last and length > last").select("key", "owner", "last", "length", F.explode(F.expr("sequence(last + 1L, length)")).alias("depth"))
    alone = tails.select(
        F.col("key").alias("conv_id"),
        "depth",
        F.when(F.col("depth") == F.col("last") + 1, F.col("owner")).otherwise(F.col("key")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        number(F.col("depth") < F.col("length")).alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("length"), F.sha2(F.col("key").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    return shared.withColumn("depth", F.col("depth").cast("long")).select(columns).unionByName(alone)
