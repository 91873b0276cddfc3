"""Recommended settings and the shared folder lookup."""

from __future__ import annotations

from tabulon.session import cluster_settings, shared_folder


def test_cluster_settings_cover_adaptive_execution_and_state():
    s = cluster_settings(123)
    assert s["spark.sql.adaptive.enabled"] == "true"
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert s["spark.sql.shuffle.partitions"] == "123"
    assert s["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_shared_folder_comes_from_the_session(spark):
    root = shared_folder(spark)
    assert root is None or not root.endswith("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
