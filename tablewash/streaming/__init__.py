"""Incremental jobs on Structured Streaming."""

from __future__ import annotations

from pyspark.sql import SparkSession

STATE_STORES = {
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "hdfs": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
}


def use_state_store(spark: SparkSession, state_store: str | None) -> None:
    """Select the state store provider for streaming queries started next.

    ``"rocksdb"`` keeps state in RocksDB on local disk (large state, little
    heap); ``"hdfs"`` keeps it in executor memory; ``None`` leaves the
    session's setting alone.  A query keeps the provider it was first
    started with, so pass the same value on every restart.
    """
    if state_store is not None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORES[state_store])
