"""Start queries whose processors keep named state variables, which need the RocksDB state store."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_state(writer: DataStreamWriter, spark, available_now: bool) -> StreamingQuery:
    """Start the query with RocksDB as its state store; other queries of the session keep theirs."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)
