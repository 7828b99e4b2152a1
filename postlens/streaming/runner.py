"""Running streaming queries: triggers, state store and idempotent batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep keyed streaming state in RocksDB (off-heap, spills to local disk).

    Word and account state grows with the vocabulary and never expires, so the default
    in-memory provider is not an option at scale.  Takes effect for new checkpoints.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    output_mode: str = "append",
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    fmt: str | None = None,
    path: str | None = None,
    options: dict[str, str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a checkpoint; either ``batch_writer`` (foreachBatch) or a sink
    format and path.  ``available_now`` drains what is there and stops.  Keyed state is
    kept in RocksDB."""
    use_rocksdb_state(df.sparkSession)
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    elif fmt:
        writer = writer.format(fmt)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err


def insert_stream_by_position(
    df: DataFrame, table: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to a declared table, matching columns by position (the stream's
    columns take the table's names, in order); progress lives in ``checkpoint``."""
    target = df.sparkSession.table(table).columns
    if len(target) != len(df.columns):
        raise ValueError(f"{table} has {len(target)} columns, the stream {len(df.columns)}")
    writer = df.toDF(*target).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)
