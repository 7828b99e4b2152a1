"""A live feed of archive files: published to the topic as they arrive, then indexed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.posts import CONSUMER_FIELDS
from postlens.plans.topic_jobs import publish_archive
from postlens.sinks.search_index import read_written_once
from postlens.sources.archive import number_lines, stream_line_files
from postlens.sources.topic import read_topic
from postlens.streaming.runner import start


def publish_archive_stream(
    spark: SparkSession,
    root: str,
    topic: str,
    quarantine: str,
    checkpoint: str,
    *,
    pattern: str = "*.json",
    topic_name: str = "posts_raw",
    max_files_per_trigger: int = 200,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish every archive file once, when it has arrived below ``root``.

    Files must appear whole (written elsewhere, then moved in).  Messages name their file and
    line in their headers; rejected lines go to ``quarantine`` with file, line and reason.  The
    checkpoint keeps which files are done, and a repeated micro-batch publishes nothing anew
    (on a folder topic; Kafka may get a repeated micro-batch's messages twice).
    """
    lines = stream_line_files(spark, root, pattern, max_files_per_trigger)
    publisher = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint.rstrip("/")).hex

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_archive(number_lines(batch, root), topic, quarantine, topic_name, f"{publisher}-{batch_id}")

    return start(lines, checkpoint, batch_writer=write, available_now=available_now)


def indexed_archive_posts(spark: SparkSession, topic: str, index: str) -> DataFrame:
    """The posts that ``index_posts_stream`` wrote to a folder index, each with the archive
    file and line that its message names; messages from elsewhere are left out."""
    header = lambda name: F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string")
    origin = read_topic(spark, topic, headers=True).select(
        header("file_name").alias("file_name"), header("line_no").cast("bigint").alias("line_no"), "partition", "offset"
    ).where("file_name is not null")
    fields = ", ".join(f"{f} {'BIGINT' if f.endswith('_count') else 'STRING'}" for f in CONSUMER_FIELDS)
    posts = read_written_once(spark, index, f"partition INT, offset BIGINT, {fields}").drop("doc_id")
    return origin.join(posts, ["partition", "offset"]).select(
        "file_name", "line_no", "partition", "offset", *CONSUMER_FIELDS)
