"""Exact de-duplication by a tree-merge of sorted digest runs.

Every partition of the table starts with a run: its digests in order, each
with the best document that it has seen and a count. In each round, groups
of ``fan_in`` neighbours merge their runs digest by digest, and only the best
document of a digest goes on. After log(partitions) rounds one run is left,
spread over the cluster by digest. A text with any number of copies so
reaches a task at most ``fan_in`` times in a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.workspace import Workspace, bounded

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _digest_columns(key: str, text: str) -> list[Column]:
    content = squeezed(F.col(text))
    return [
        F.col(key),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("points"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.xxhash64(content).alias("proof"),
    ]


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per document: its key, ``keep_id`` (the document of this text
    that stays), ``group_size``, ``kept``, ``text_sha256`` and ``points``, the
    characters of the text.

    Texts are equal when they differ in white space only. Of equal texts the
    one with the most characters stays, then that with the smallest key; a
    null key comes last. Documents are merged only if a second, independent
    hash of the text agrees with the digest. Rows repeated in full are each
    reported, with the same decision. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "copies")
    prints = work.stage(docs.select(*_digest_columns(key, text), F.spark_partition_id().alias("node")))
    nodes = (prints.agg(F.max("node")).first()[0] or 0) + 1

    rank = F.struct((-F.col("points")).alias("shorter"), F.col(key).isNull().alias("no_key"), F.col(key).alias("key"))
    runs = prints.select("digest", "proof", "node", rank.alias("best"), F.lit(1).cast("long").alias("copies"))
    while True:
        nodes = -(-nodes // fan_in)
        runs = (
            runs.withColumn("node", F.floor(F.col("node") / fan_in).cast("int"))
            .groupBy("digest", "proof", "node")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        )
        if nodes == 1:
            break
    stays = runs.select("digest", "proof", "best", "copies")
    return prints.join(stays, ["digest", "proof"]).select(
        key,
        F.col("best.key").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col(key).eqNullSafe(F.col("best.key")) & (F.col("points") == -F.col("best.shorter"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "points",
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each text, all its columns unchanged.

    See ``find_copies`` for what counts as equal and which row stays. Where
    the row that stays is repeated in full, one of the repeats stays.
    """
    found = find_copies(docs, key, text)
    parts = [F.col(key).alias("_key"), F.col("text_sha256").alias("_digest"), F.col("points").alias("_points")]
    dropped = bounded(found.where("not kept").select(*parts).distinct())
    repeated = found.where("kept").groupBy(key, "text_sha256", "points").count().where("count > 1").select(*parts)
    digest = F.sha2(squeezed(F.col(text)), 256)
    points = F.length(F.coalesce(F.col(text), F.lit("")))

    def same(table: DataFrame) -> Column:
        return (
            docs[key].eqNullSafe(table["_key"]) & (digest == table["_digest"]) & (points == table["_points"])
        )

    kept = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    repeated = bounded(repeated)
    # Longer than every name in ``docs``, so it replaces none of its columns.
    mark = "_".join(["digest", *docs.columns])
    single = docs.join(repeated, same(repeated), "left_semi").withColumn(mark, digest)
    single = single.dropDuplicates([key, mark]).drop(mark)
    return kept.join(repeated, same(repeated), "left_anti").unionByName(single)
