"""Spark settings the jobs are designed for.

Callers own the session; ``cluster_settings`` lists what to put on it for
large inputs, and ``configure`` applies the list to a builder. None of the
jobs depends on them for correct results, only for speed and stable state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Settings for large inputs.

    * Adaptive execution re-plans each stage from real sizes: it coalesces
      small shuffle partitions, splits partitions crowded by a hot key in
      sort-merge joins, and turns joins into broadcasts when a side is small.
    * ``shuffle_partitions`` is the upper bound adaptive execution coalesces
      from; size it so a partition stays near the advisory 128 MB.
    * Streaming de-duplication and aggregation state lives in RocksDB, so it
      can exceed executor memory, with changelog checkpointing.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 4000) -> SparkSession.Builder:
    """Applies ``cluster_settings`` to a session builder."""
    for key, value in cluster_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder


def shared_folder(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or the one set
    with ``SparkContext.setCheckpointDir``; None when neither is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None
