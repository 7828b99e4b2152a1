"""Streaming keyed aggregates over numbered readings (ticks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.counts import running_sum_changelog
from postlens.session import path_exists
from postlens.sinks.search_index import write_documents
from postlens.streaming.runner import start

TICK_SCHEMA_DDL = "tick_id BIGINT, id BIGINT, data TINYINT, emitted_at TIMESTAMP"
CHANGELOG_SCHEMA_DDL = "tick_id BIGINT, op STRING, id_res BIGINT, data_sum BIGINT"
TOTALS_DDL = "id_res BIGINT, total BIGINT, rows BIGINT"


def bucket_readings(ticks: DataFrame) -> DataFrame:
    """The present readings of buckets ``id div 2`` above 1, as 64-bit numbers."""
    return ticks.select(
        "tick_id", "emitted_at", F.expr("id div 2").alias("id_res"), F.col("data").cast("bigint").alias("data")
    ).where(F.col("data").isNotNull() & (F.col("id_res") > 1))


def read_ticks_stream(
    spark: SparkSession, location: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Readings arriving as Parquet files in a folder, as a stream."""
    reader = spark.readStream.schema(TICK_SCHEMA_DDL)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


# Sum of data per bucket id div 2 for buckets above 1, as a SQL derived table whose
# computed column is filtered outside it.  Sums are 64-bit although readings are 8-bit.
BUCKET_SUMS_QUERY = """
SELECT id_res, SUM(data) AS data_sum
FROM (SELECT id DIV 2 AS id_res, CAST(data AS BIGINT) AS data FROM {ticks})
WHERE id_res > 1
GROUP BY id_res
"""


def bucket_sums(ticks: DataFrame) -> DataFrame:
    """Sum of data per bucket ``id div 2`` (integer division: 5 gives 2) for buckets
    above 1, in Spark SQL over ``ticks`` (a table or a stream); NULL readings are
    ignored."""
    return ticks.sparkSession.sql(BUCKET_SUMS_QUERY, ticks=ticks)


def bucket_sum_stream(
    spark: SparkSession,
    location: str,
    table: str,
    checkpoint: str,
    *,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running bucket sums, updated buckets upserted per micro-batch by ``id_res``."""
    sums = bucket_sums(read_ticks_stream(spark, location, file_pattern, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_documents(batch, table, batch_id, F.col("id_res"), ["id_res", "data_sum"])

    return start(sums, checkpoint, output_mode="update", batch_writer=write, available_now=available_now)


def changelog_stream(
    spark: SparkSession,
    location: str,
    sink: str,
    checkpoint: str,
    *,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """The bucket sums as a changelog stream: per reading, ``+I`` for a new bucket, else
    ``-U`` with the previous sum and ``+U`` with the new one.

    Within a micro-batch a bucket's readings are taken in order of emission time, then tick
    id; across micro-batches in arrival order, so the result equals the stored-table
    changelog when readings arrive in emission order.

    Every micro-batch stores the totals of all buckets beside the checkpoint, and the next one
    continues from them.  Inside a micro-batch the running sums are split by minute of
    emission, so a bucket with most of the readings spreads over tasks.  Rows go to
    ``sink/batch_id=N``; a replayed micro-batch starts from the same totals and rewrites them.
    """
    readings = bucket_readings(read_ticks_stream(spark, location, file_pattern, max_files_per_trigger))
    totals_folder = f"{checkpoint.rstrip('/')}_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = f"{totals_folder}/{batch_id - 1}"
        if path_exists(session, before):
            earlier = session.read.schema(TOTALS_DDL).parquet(before)
        else:
            earlier = session.createDataFrame([], TOTALS_DDL)
        changes = running_sum_changelog(
            batch, "id_res", "data", ["emitted_at"], "tick_id", F.date_trunc("minute", "emitted_at"), earlier=earlier)
        changes.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        added = batch.groupBy("id_res").agg(F.sum("data").alias("total"), F.count(F.lit(1)).alias("rows"))
        totals = earlier.unionByName(added).groupBy("id_res").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
        totals.write.mode("overwrite").parquet(f"{totals_folder}/{batch_id}")

    return start(readings, checkpoint, batch_writer=write, available_now=available_now)
