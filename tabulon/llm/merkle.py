"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

The rows of a group, say those of one language, form a tree: runs of
``fanout`` neighbours are hashed together until one node is left, and the
tops of the groups form the tree of the dataset. Whoever holds the root can
check any row with the digests beside its path alone.

The leaves of a group are cut into aligned blocks. Each block hashes its own
subtree, and then the blocks swap the tops of their subtrees in a butterfly:
in every round a block hears from one block of each neighbouring subtree and
hashes the common parent itself. So many blocks compute the same ancestors,
but each ends up with all the digests above it, and nothing has to be sent
down again. A group of any size takes log(blocks) rounds, and no task ever
holds more than one block.

All of it is SQL expressions over lowercase hex digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.fence import computed_once
from tabulon.llm.workspace import Workspace

#: A block holds up to ``fanout ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 3


def _framed(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row. Every value is led by its length in bytes, and a null
    is ``-``, so that different rows never give the same input."""
    return F.sha2(F.concat(*map(_framed, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _in_blocks(leaves: DataFrame, work: Workspace, fanout: int) -> DataFrame:
    """The leaves of every tree, numbered in the order of their keys and cut
    into blocks, one row each: ``tree``, ``block``, the number of ``blocks``,
    ``members`` in order and the ``levels`` of the block's own subtree."""
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("key"), "node", "place"]
    leaves = work.stage(leaves.withColumn("place", F.monotonically_increasing_id()))
    placed = work.stage(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("place").withColumns(
            {"piece": F.spark_partition_id(), "at": F.monotonically_increasing_id()}
        )
    )
    work.discard(leaves)
    pieces = placed.groupBy("tree", "piece").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    starts = pieces.selectExpr(
        "tree as tree_",
        "piece as piece_",
        "sum(rows) over (partition by tree order by piece) - rows - first as shift",
        "sum(rows) over (partition by tree) as leaves",
    )
    same = F.col("tree").eqNullSafe(F.col("tree_")) & (F.col("piece") == F.col("piece_"))
    size = fanout**BLOCK_LEVELS
    blocks = (
        placed.join(starts, same)
        .withColumn("at", F.col("at") + F.col("shift"))
        .groupBy("tree", "leaves", F.expr(f"at div {size}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("members"))
    )
    spans = F.array(*[F.lit(fanout**level).cast("long") for level in range(BLOCK_LEVELS)])

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(1), F.size(level), F.lit(fanout))
        return F.transform(runs, lambda at: F.sha2(F.array_join(F.slice(level, at, fanout), ""), 256))

    levels = F.aggregate(
        F.filter(spans, lambda span: span < F.col("leaves")),
        F.array(F.transform("members", lambda leaf: leaf["node"])),
        lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))),
    )
    return work.stage(blocks.select("tree", "block", F.expr(f"(leaves - 1) div {size} + 1").alias("blocks"), "members", levels.alias("levels")))


def _swapped(state: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round of the butterfly. Blocks of a subtree of ``span`` blocks share
    its top, ``node``; afterwards those of ``fanout`` such subtrees do.

    The blocks of a subtree deal the receivers of its top among themselves. If
    the last subtree of a tree has fewer blocks, each of them serves more.
    """
    wide = span * fanout
    held = f"least({span}L, blocks - (block - block % {span}))"
    lows = f"sequence(block % {span}, {span - 1}L, {held})"
    turns = f"sequence(0L, {fanout - 1}L)"
    receivers = f"flatten(transform({turns}, t -> transform({lows}, low -> block - block % {wide} + t * {span} + low)))"
    sent = state.select(
        "tree",
        "blocks",
        F.expr(f"explode(if(blocks > {span}, {receivers}, array(block)))").alias("to"),
        F.col("block").alias("from"),
        "node",
        "steps",
    ).where("to < blocks")
    heard = sent.groupBy("tree", "blocks", F.col("to").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(F.expr(f"`from` % {wide} div {span}").alias("slot"), "node"))).alias("heard"),
        F.max(F.when(F.col("to") == F.col("from"), F.col("steps"))).alias("steps"),
    )
    nodes = F.transform("heard", lambda one: one["node"])
    heard = computed_once(heard.select("tree", "blocks", "block", "steps", nodes.alias("nodes"), F.expr(f"cast(block % {wide} div {span} as int)").alias("own")))
    step = F.struct(
        F.array_join(F.slice("nodes", F.lit(1), F.col("own")), "").alias("before"),
        F.array_join(F.slice("nodes", F.col("own") + 2, F.lit(fanout)), "").alias("after"),
    )
    return heard.select(
        "tree",
        "blocks",
        "block",
        F.when(F.col("blocks") > span, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.get("nodes", F.lit(0))).alias("node"),
        F.when(F.col("blocks") > span, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"),
    )


def _trees(leaves: DataFrame, work: Workspace, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of every tree, and for each block the ``node`` at the top of
    its tree and the ``steps`` from the block up to there."""
    blocks = _in_blocks(leaves, work, fanout)
    none = F.array().cast("array<struct<before: string, after: string>>")
    state = blocks.select("tree", "blocks", "block", F.get(F.element_at("levels", -1), F.lit(0)).alias("node"), none.alias("steps"))
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        state = _swapped(state, span, fanout)
        span *= fanout
    return blocks, work.stage(state)


def _with_proofs(blocks: DataFrame, state: DataFrame, fanout: int) -> DataFrame:
    """One row per leaf: ``tree``, its ``node`` and ``row``, the ``top`` of its
    tree and the ``steps`` up to it."""

    def below(at: Column) -> Column:
        def step(level: Column, height: Column) -> Column:
            place = F.floor(at / F.pow(F.lit(fanout), height)).cast("int")
            own = place % fanout
            return F.struct(
                F.array_join(F.slice(level, place - own + 1, own), "").alias("before"),
                F.array_join(F.slice(level, place + 2, F.lit(fanout - 1) - own), "").alias("after"),
            )

        return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), step)

    tops = state.select(F.col("tree").alias("tree_"), F.col("block").alias("block_"), F.col("node").alias("top"), F.col("steps").alias("above"))
    same = F.col("tree").eqNullSafe(F.col("tree_")) & (F.col("block") == F.col("block_"))
    members = F.transform("members", lambda leaf, at: F.struct(leaf["node"].alias("node"), leaf["row"].alias("row"), below(at).alias("below")))
    return (
        blocks.join(tops, same)
        .select("tree", "top", "above", F.inline(members))
        .select("tree", "node", "row", "top", F.concat("below", "above").alias("steps"))
    )


def manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    group: str = "lang",
    keep: Sequence[str] = (),
    fanout: int = 8,
) -> DataFrame:
    """One row per document: its key, the ``keep`` columns unchanged, its digest
    ``leaf``, the top of its group ``subroot``, the ``root`` of the dataset and
    its ``proof``.

    A leaf covers the named ``columns``. Leaves of a group go by key, groups by
    name, nulls first, and text by its bytes. A proof lists, from the leaf up,
    the digests before and after the own one in each run, as one text each
    (``folded`` computes the root from it). A lone node is not hashed again.

    Rows with equal keys go by their digests; rows repeated in full have the
    same leaf and a proof each. An empty table gives an empty result. Columns
    that are not named never matter, whatever their names.
    """
    if fanout < 2:
        raise ValueError("a run must have at least two nodes")
    work = Workspace(docs.sparkSession, "manifest")
    leaves = docs.select(
        F.col(group).alias("tree"),
        F.col(key).alias("key"),
        leaf_digest(*[F.col(c) for c in columns]).alias("node"),
        F.struct(key, *keep).alias("row"),
    )
    blocks, state = _trees(leaves, work, fanout)
    tops = state.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree").alias("row"))
    over = _with_proofs(*_trees(tops, work, fanout), fanout)
    over = work.stage(over.select(F.col("row.tree").alias("group_"), F.col("top").alias("root"), F.col("steps").alias("last")))
    found = state.join(over, F.col("tree").eqNullSafe(F.col("group_")))
    # The way from the subroot to the root goes with the blocks, not with every leaf.
    above = found.select("tree", "block", F.struct("node", "root").alias("node"), F.concat("steps", "last").alias("steps"))
    return _with_proofs(blocks, above, fanout).select(
        "row.*", F.col("node").alias("leaf"), F.col("top.node").alias("subroot"), F.col("top.root").alias("root"), F.col("steps").alias("proof")
    )
