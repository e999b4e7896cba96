"""Streaming table sinks with exactly-once semantics.

Every job uses the ``availableNow`` trigger: it processes all rows that arrived since its last run,
in as many micro-batches as the source chooses, and returns. Call it again with the same folder to
resume from the checkpoint, even after a crash. No watermark is set, since late rows must be kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabulant.sources.batch_log import BatchLog
from tabulant.sources.running_table import IncrementalTable, upsert_by
from tabulant.sources.tables import create_local_df
from tabulant.workspace import setting

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_append_stream(stream_df: DataFrame, folder: str, name: str) -> StreamingQuery:
    """Start appending ``stream_df`` to the Parquet table ``name`` in ``folder``."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return _start(writer, folder, name)


def append(stream_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Append new rows to the table ``name`` and return a stream that reads from that table."""
    await_queries(start_append_stream(stream_df, folder, name))
    return stream_df.sparkSession.readStream.schema(stream_df.schema).parquet(
        f"{folder}/{name}"
    )


def upsert_aggregate(
    agg_df: DataFrame,
    folder: str,
    name: str,
    keys: Sequence[str],
    section: Column | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate's changed groups into the table ``name``; return the table."""

    def open_table(spark: SparkSession) -> IncrementalTable:
        return IncrementalTable(spark, f"{folder}/{name}", section)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return open_table(batch_df.sparkSession).merge(
            batch_id, batch_df, upsert_by(keys)
        )

    _run_foreach_batch(agg_df, folder, name, upsert_batch)
    table = open_table(agg_df.sparkSession)
    return table.read() if table.exists() else _create_empty_df(agg_df)


def accumulate_batches(
    stream_df: DataFrame,
    folder: str,
    name: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate each micro-batch with ``combine`` and append it to the ``BatchLog`` ``name``.

    Return the combined result of all batches. ``combine`` must accept its own output. The cost of
    a batch depends only on its size, not on the size of the table.
    """

    def open_log(spark: SparkSession) -> BatchLog:
        return BatchLog(spark, f"{folder}/{name}", combine)

    def append_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return open_log(batch_df.sparkSession).append(batch_id, combine(batch_df))

    _run_foreach_batch(stream_df, folder, name, append_batch)
    batch_log = open_log(stream_df.sparkSession)
    return (
        batch_log.read() if batch_log.exists() else combine(_create_empty_df(stream_df))
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the off-heap RocksDB state store for queries first started within this context."""
    return setting(spark, _STATE_STORE_SETTING, _ROCKS_DB)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate; if one fails, stop the others too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _run_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    name: str,
    write_batch: Callable[[DataFrame, int], bool],
) -> None:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # A replayed batch must still be evaluated, or the state store would not be updated.
            batch_df.write.format("noop").mode("append").save()

    await_queries(
        _start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            folder,
            name,
        )
    )


def _create_empty_df(stream_df: DataFrame) -> DataFrame:
    return create_local_df(stream_df.sparkSession, [], stream_df.schema)


def _start(writer: DataStreamWriter, folder: str, name: str) -> StreamingQuery:
    checkpoint_dir = f"{folder}/checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
