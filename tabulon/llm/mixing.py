"""Mixing sources to target weights, by a splitting tree of exact quotas.

Every source's words are dealt into blocks. A source's target then says
exactly how many of its blocks the mix takes, in up to two passes or more
over the source; the last block is cut so that the words fit, too.

A tree deals the blocks to the output shards. Its root holds how many blocks
of each source the mix takes. Each node gives its left half as many blocks of
each source as a random draw without replacement would (a multivariate
hypergeometric draw), and its right half the rest, until a node is one shard.
So every shard gets the sources in nearly the mix's own shares, all quotas
add up exactly, and no task ever sees more than counts. At last each shard
takes the next blocks of each source's random order and shuffles their
documents among themselves.

All of it is SQL expressions; draws are hashes of a seed, so reruns agree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.fence import computed_once
from tabulon.functions.hashing import unit_interval_hash
from tabulon.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"


def target_shares(sizes: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Adds ``target`` to ``sizes``, one row per source with ``source``, its
    ``words`` and its ``weight``: the words that the mix takes of it.

    All sources share ``share`` times all words by their weights. A target
    stops at ``repeats`` times its source's words, and the others share the
    excess by weight, until no target is above. Sources reach that limit in
    the order of limit to weight, so one running sum finds them all.
    """
    order = "order by repeats * words / weight, source nulls last"
    return (
        sizes.withColumn("repeats", F.lit(float(repeats)))
        .selectExpr(
            "*",
            f"{share} * sum(words) over () - sum(repeats * words) over ({order}) + repeats * words as rest",
            f"sum(weight) over () - sum(weight) over ({order}) + weight as weights",
        )
        .selectExpr("*", f"first(if(rest / weights <= repeats * words / weight, rest / weights, null), true) over ({order}) as level")
        .selectExpr("source", "words", "weight", "least(repeats * words, level * weight) as target")
    )


def hypergeometric(marked: Column, others: Column, drawn: Column, luck: Column) -> Column:
    """How many of ``drawn`` balls are marked, drawn without replacement from
    ``marked`` and ``others``; ``luck`` in [0, 1) decides.

    The chances of neighbouring numbers have a simple ratio. So they are added
    up, first all and then as far as ``luck`` goes, over all possible numbers
    within ten deviations of the mean.
    """
    total = marked + others
    mean = drawn * marked / total
    spread = 10 * F.sqrt(mean * others / total * (total - drawn) / F.greatest(total - 1, F.lit(1))) + 10
    low = F.greatest(F.lit(0), drawn - others, F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")

    def next_chance(chance: Column, x: Column) -> Column:
        return chance * (marked - x + 1) * (drawn - x + 1) / (x * (others - drawn + x))

    steps = F.filter(F.sequence(low, high), lambda x: x > low)
    first = F.struct(F.lit(1.0).alias("chance"), F.lit(1.0).alias("sum"))

    def add(so_far: Column, x: Column) -> Column:
        chance = next_chance(so_far["chance"], x)
        return F.struct(chance.alias("chance"), (so_far["sum"] + chance).alias("sum"))

    goal = luck * F.aggregate(steps, first, add)["sum"]
    start = F.struct(F.lit(1.0).alias("chance"), F.lit(1.0).alias("sum"), low.alias("number"), goal.alias("goal"))

    def go(so_far: Column, x: Column) -> Column:
        chance = next_chance(so_far["chance"], x)
        number = F.when(so_far["sum"] <= so_far["goal"], x).otherwise(so_far["number"])
        return F.struct(chance.alias("chance"), (so_far["sum"] + chance).alias("sum"), number.alias("number"), so_far["goal"].alias("goal"))

    return F.aggregate(steps, start, go)["number"]


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deals ``quota`` blocks of every ``source`` to shards 0 to ``shards - 1``:
    ``source``, ``shard`` and ``quota``, without empty ones. The shards' sums
    differ by one at most."""
    sources = F.sort_array(F.collect_list(F.struct("source", F.col("quota").cast("long").alias("quota"))))
    nodes = quotas.agg(sources.alias("sources"), F.sum("quota").cast("long").alias("blocks")).withColumns(
        {"first": F.lit(0), "shards": F.lit(shards)}
    )
    for level in range((shards - 1).bit_length()):
        if level % 8 == 7:  # enough nodes to spread
            nodes = nodes.repartition("first")
        nodes = computed_once(nodes.withColumn("half", F.expr("shards div 2").cast("int")))
        # The left half's shards take one block more each while some are left over.
        goal = F.expr("half * (blocks div shards) + least(half, blocks % shards)")
        start = F.struct(goal.alias("room"), F.col("blocks").alias("rest"), F.array().cast("array<bigint>").alias("taken"))

        def deal(so_far: Column, source: Column) -> Column:
            luck = unit_interval_hash(seed, F.col("first"), F.col("shards"), source["source"])
            drawn = hypergeometric(source["quota"], so_far["rest"] - source["quota"], so_far["room"], luck)
            taken = F.when((so_far["room"] == 0) | (source["quota"] == 0), F.lit(0).cast("long")).otherwise(drawn)
            return F.struct(
                (so_far["room"] - taken).alias("room"), (so_far["rest"] - source["quota"]).alias("rest"), F.concat(so_far["taken"], F.array(taken)).alias("taken")
            )

        split = computed_once(nodes.withColumn("given", F.aggregate("sources", start, deal)["taken"]).withColumn("goal", goal))

        def part(taken: str, blocks: str, first: str, count: str) -> str:
            quotas_of = f"transform(sources, (s, i) -> named_struct('source', s.source, 'quota', {taken}))"
            return f"named_struct('sources', filter({quotas_of}, s -> s.quota > 0), 'blocks', {blocks}, 'first', {first}, 'shards', {count})"

        parts = [part("given[i]", "goal", "first", "half"), part("s.quota - given[i]", "blocks - goal", "first + half", "shards - half")]
        nodes = split.select(F.expr(f"inline(filter(array({', '.join(parts)}), n -> n.shards > 0))"))
    return nodes.selectExpr("first as shard", "inline(sources)").select("source", "shard", "quota")


@dataclass(frozen=True)
class Mix:
    """``pieces`` has one row per piece of a document that the mix takes: the
    key, the ``pass`` over the source, the first word ``start`` and the number
    of ``words``, the output ``shard`` and the ``place`` in its random order.

    ``documents`` has the key of every document, its ``size`` in words, its
    ``source_size``, the source's ``target`` and the words ``taken``, repeats
    counted, also where that is none.
    """

    pieces: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 200_000,
    shard_words: int = 20_000_000,
    seed: int = 0,
) -> Mix:
    """Takes documents, or parts of them, so that sources have their target weights.

    ``weights`` has the weight, above zero, of every ``source``; see
    ``target_shares`` for how they become targets. A source's words add up to
    its target, rounded, and no word is taken twice in one pass. Long documents
    lie in several pieces of up to a tenth of ``block_words``. One task orders
    the blocks of a source, so ``block_words`` should grow with huge sources.

    A null source is a source like any other; null and empty texts have no
    words, and no pieces. Rows with equal keys count as documents of their
    own. An empty table gives empty results.
    """
    work = Workspace(docs.sparkSession, "mix")
    sized = work.stage(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"))
    weighed = weights.select(F.col("source").alias("source_"), F.col("weight").cast("double").alias("weight"))
    sources = totals.join(weighed, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
    targets = work.stage(target_shares(sources, share, repeats).withColumn("dealt", F.ceil(F.col("words") / block_words)))
    known = targets.select(F.col("source").alias("source_"), F.col("words").alias("source_size"), "target", "dealt")
    documents = sized.join(known, F.col("source").eqNullSafe(F.col("source_")))

    # A piece falls into a random block of its source.
    longest = max(1, block_words // 10)
    luck = unit_interval_hash(seed, "key", "size", "start")
    pieces = work.stage(
        documents.where("size > 0")
        .select("*", F.explode(F.expr(f"sequence(0L, size - 1, {longest}L)")).alias("start"))
        .select("key", "row", "source", "start", F.expr(f"least(size - start, {longest})").alias("words"), F.floor(luck * F.col("dealt")).alias("block"))
    )

    # Every pass goes through the blocks in an order of its own, until it has enough.
    passes = targets.select(
        F.col("source").alias("source_"), F.posexplode(F.expr(f"transform(sequence(0, {repeats - 1}), p -> least(words, greatest(0L, cast(round(target) as bigint) - p * words)))")).alias("pass", "enough")
    ).where("enough > 0")
    blocks = pieces.groupBy("source", "block").agg(F.sum("words").alias("words"))
    order = Window.partitionBy("source", "pass").orderBy(unit_interval_hash(seed + 1, "pass", "block"), "block")
    drawn = (
        blocks.join(passes, F.col("source").eqNullSafe(F.col("source_")))
        .withColumn("room", F.col("enough") - F.sum("words").over(order) + F.col("words"))
        .where("room > 0")
    )
    number = F.row_number().over(Window.partitionBy("source").orderBy("pass", F.col("room").desc()))
    drawn = work.stage(drawn.select("source", "block", "pass", "room", number.alias("number")))

    quotas = drawn.groupBy("source").agg(F.count("*").alias("quota"))
    shards = math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / shard_words)
    dealt = split_quotas(quotas, max(1, shards), seed)
    before = F.sum("quota").over(Window.partitionBy("source").orderBy("shard")) - F.col("quota")
    places = dealt.withColumn("before", before).select(
        F.col("source").alias("source_"), "shard", F.explode(F.expr("sequence(before + 1, before + quota)")).alias("number_")
    )
    taken = (
        drawn.join(places, F.col("source").eqNullSafe(F.col("source_")) & (F.col("number") == F.col("number_")))
        .select(F.col("source").alias("source_"), F.col("block").alias("block_"), "pass", "room", "shard")
    )

    # A block that has more words than the pass still needs gives its first ones.
    within = Window.partitionBy("source", "block", "pass").orderBy(unit_interval_hash(seed + 2, "key", "start"), "row", "start")
    mix = (
        pieces.join(taken, F.col("source").eqNullSafe(F.col("source_")) & (F.col("block") == F.col("block_")))
        .withColumn("room", F.col("room") - F.sum("words").over(within) + F.col("words"))
        .where("room > 0")
        .withColumn("words", F.least("words", "room"))
    )
    shuffled = Window.partitionBy("shard").orderBy(unit_interval_hash(seed + 3, "key", "start", "pass"), "row", "start", "pass")
    place = F.row_number().over(shuffled) - 1
    mix = work.stage(mix.select("key", "row", "pass", "start", "words", "shard", place.alias("place")))
    taken = documents.join(mix.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left")
    return Mix(
        mix.select(F.col("key").alias(key), "pass", "start", "words", "shard", "place"),
        taken.select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")),
    )
