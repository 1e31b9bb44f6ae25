"""Shared streaming helpers for deduplication and exactly-once output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from broadsheet.runtime import create_local_df, materialize, tuned
from broadsheet.sources.store import Store

DEDUP_SALT_BUCKETS = 256
# Late data is always accepted, so keys are never evicted. Use RocksDB because the state can outgrow the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``, keeping the first row seen.

    Spark does not partially deduplicate a stream before the shuffle, so all rows for a hot key would go to one
    task. A salted first pass spreads them across tasks, each of which emits a single row per key and salt.
    """
    salted_df = stream.withColumn("_salt", spark_partition_id() % DEDUP_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def append_to_parquet(
    stream: DataFrame, path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return _start(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        path,
        trigger_interval,
    )


def for_each_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    # Spark disables adaptive query execution in the stream's session. A union with this empty DataFrame moves the
    # batch back to the caller's session, where skewed joins and writes are rebalanced.
    empty_df = create_local_df(stream.sparkSession, [], stream.schema)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            materialize(empty_df.union(batch_df)), batch_id
        )
    )
    return _start(stream.sparkSession, writer, path, trigger_interval)


def for_each_batch_idempotent(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Commit the output of ``write_batch`` atomically with the batch ID, so that replayed batches are skipped."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("last_batch", -1):
            with store.change(last_batch=batch_id):
                write_batch(batch_df)

    return for_each_batch(stream, store.path, process_batch, trigger_interval)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query with a trigger interval such as ``1 minute``. Without one, process available input and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with tuned(spark, _ROCKSDB_STATE_CONF):
        return (
            writer.option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
