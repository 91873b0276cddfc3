"""Shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone: no
ring table is kept, and one more shard takes rows from all others but moves
none between them (Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm", 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.workspace import Workspace


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jumping = np.arange(len(state))
    while len(jumping):
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[jumping] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[jumping] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = target < shards
        jumping = jumping[inside]
        shard[jumping] = target[inside]
    return shard


def shard_of(keys: list[Column], shards: int) -> Column:
    """The shard of a row by its key columns; a null is a key value like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(key: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(key.to_numpy(np.int64), shards), dtype="int32")

    return jump(F.xxhash64(*(F.coalesce(k.cast("string"), F.lit("\0null")) for k in keys)))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``size`` in bytes (UTF-8 text plus 8),
    ``text_crc32``, its ``shard``, its ``slot`` there and its ``grown_shard``,
    the shard it would have with one shard more.

    Slots number the documents of a shard from 0 without gaps. They are
    counted in two steps, within each piece of the table and over the pieces,
    so no task handles a whole shard. A null text counts as empty. Documents
    with equal keys, null ones included, share a shard and have slots of
    their own; an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "shards")
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = work.stage(
        docs.select(
            F.col(key),
            (F.octet_length(content) + F.lit(8)).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            shard_of([F.col(key)], shards).alias("shard"),
            shard_of([F.col(key)], shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("piece"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    counts = placed.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("piece")) - F.col("rows")
    starts = counts.select("shard", "piece", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("place")) - 1
    return (
        placed.withColumn("within", within)
        .join(starts, ["shard", "piece"])
        .select(key, "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")
    )
