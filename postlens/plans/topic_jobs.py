"""Batch jobs over the stored topic, the post archive and the word-count index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.posts import POST_FIELDS, parse_created_at, parse_json_text, utc_day
from postlens.operators.rows import select_where
from postlens.session import checkpoint_root, fresh_dir, spread_for_row_work
from postlens.sources.archive import classified, read_line_files, rejected
from postlens.sources.tables import read_table
from postlens.sources.topic import decode_records, to_messages, valid_posts, write_messages

TOPIC_FILE = "topic_messages.parquet"
ARCHIVE_KEYS = ["file_name", "line_no"]

# DuckDB SQL stating the current counts of the keyless index, used by the tests.
INDEX_CURRENT_COUNTS_SQL = """
SELECT word, COUNT(*) AS docs, MAX(number) AS max_number,
       arg_max(number, lpad(epoch_us(written_at)::VARCHAR, 20, '0') || '|' || lpad(batch_id::VARCHAR, 20, '0') || '|' || doc_id) AS current
FROM (
  SELECT doc_id, batch_id, written_at,
         json_extract_string(source, '$.word') AS word,
         CAST(json_extract(source, '$.number') AS BIGINT) AS number
  FROM index_docs
  WHERE index_name = 'word_count' AND json_valid(source) AND json_type(source) = 'OBJECT'
    AND json_type(source, '$.word') = 'VARCHAR' AND json_type(source, '$.number') IN ('UBIGINT', 'BIGINT'))
GROUP BY word
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Decoding JSON is the costly part of every job here: spread it over all cores.
    return spread_for_row_work(read_table(spark, tables_dir, "topic_messages"))


def topic_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and gaps, bad records, re-sends and
    the first and last append time."""
    return partition_audit(_records(spark, tables_dir))


def partition_audit(records: DataFrame) -> DataFrame:
    """Audit of a topic's records per (topic, partition), in one scan and one parse.

    Records are first combined per partition and value digest (SHA-256 of the value
    bytes, with their length): equal values are re-sends of each other, and validity is
    a function of the value, so each such group is either all valid or all bad.  Only
    these digests and small per-group figures cross the shuffle, never the values.
    """
    decoded = decode_records(records).select(
        "topic",
        "partition",
        "offset",
        "ts",
        "valid",
        F.sha2(F.col("value"), 256).alias("digest"),
        F.octet_length("value").alias("size"),
    )
    per_value = decoded.groupBy("topic", "partition", "digest", "size").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and("valid").alias("valid"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    stats = per_value.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        F.sum(F.when(~F.col("valid"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("valid"), F.col("n") - 1).otherwise(0)).alias("resent"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return stats.select(
        "topic",
        "partition",
        F.col("records").cast("bigint").alias("records"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).cast("bigint").alias("gaps"),
        F.col("bad").cast("bigint").alias("bad"),
        F.col("resent").cast("bigint").alias("resent"),
        "first_ts",
        "last_ts",
    )


def late_posts_report(spark: SparkSession, tables_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of arrival: valid records, those with a known creation time, those
    more than an hour late and the largest lateness in seconds."""
    posts = valid_posts(_records(spark, tables_dir), ["created_at"])
    created = parse_created_at(F.col("created_at"))
    lateness = F.floor((F.unix_micros("ts") - F.unix_micros(created)) / F.lit(1_000_000))
    timed = posts.select(utc_day(F.col("ts")).alias("day"), lateness.alias("lateness"))
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lateness").alias("timed"),
        F.count_if(F.col("lateness") > late_after_s).alias("late"),
        F.max("lateness").cast("bigint").alias("max_lateness"),
    )


def merge_topic_into_posts(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Posts table merged with the topic by id_str: an id on the topic takes all ten
    fields of its latest valid record (greatest ts, partition, offset); other ids keep
    the greatest of their table rows.  ``source`` tells which side a row came from."""
    rest = F.struct(*POST_FIELDS[1:])
    arrived = valid_posts(records).where(F.col("id_str").isNotNull()).select(
        "id_str", rest.alias("r"), F.struct(F.lit(1).alias("side"), "ts", "partition", "offset").alias("place"))
    stored = posts.select("id_str", rest.alias("r"), F.struct(
        F.lit(0).alias("side"), F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset")).alias("place"))
    # Rows of the table tie on their place; their own values then decide.
    last = F.max(F.struct("place", "r")).alias("last")
    return arrived.unionByName(stored).groupBy("id_str").agg(last).select(
        "id_str", "last.r.*", F.when(F.col("last.place.side") == 1, "topic").otherwise("table").alias("source"))


def upsert_posts_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic's posts into the posts table by id and store the merged table."""
    posts = read_table(spark, tables_dir, "tweets").select(*POST_FIELDS)
    merged = merge_topic_into_posts(posts, _records(spark, tables_dir))
    target = fresh_dir(spark, "posts_merged")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current_word_counts(index_docs: DataFrame, index_name: str = "word_count") -> DataFrame:
    """One row per word of a keyless count index: documents, largest number and the
    number of its latest document (greatest written_at, batch_id, doc_id)."""
    docs = index_docs.where(F.col("index_name") == F.lit(index_name)).select(
        "doc_id",
        "batch_id",
        "written_at",
        parse_json_text(F.col("source")).alias("v"),
    )
    well_typed = (
        F.schema_of_variant("v").startswith("OBJECT")
        & (F.schema_of_variant(F.variant_get("v", "$.word", "variant")) == "STRING")
        & (F.schema_of_variant(F.variant_get("v", "$.number", "variant")) == "BIGINT")
    )
    typed = select_where(
        docs,
        well_typed,
        [
            F.variant_get("v", "$.word", "string").alias("word"),
            F.variant_get("v", "$.number", "bigint").alias("number"),
            F.struct("written_at", "batch_id", "doc_id").alias("order"),
        ],
    )
    return typed.groupBy("word").agg(
        F.count(F.lit(1)).alias("docs"),
        F.max("number").alias("max_number"),
        F.max_by("number", "order").alias("current"),
    )


def index_current_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyless word-count index read back as one current count per word."""
    return current_word_counts(read_table(spark, tables_dir, "index_docs"))


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines")


def publish_archive(
    lines: DataFrame, topic: str, quarantine: str, topic_name: str = "posts_raw", publication: str | None = None
) -> DataFrame:
    """Validate archive lines, quarantine rejects and publish valid posts as keyless
    JSON messages, each file's lines in line order.  Returns the published lines.

    Every message names its file and line in its headers.  Lines are classified once into a
    checkpoint (``spark.checkpoint.dir``); the quarantine, the messages and the returned rows
    all read that.  Repeating a named ``publication`` changes nothing.
    """
    checkpoint_root(lines.sparkSession)
    checked = classified(lines, ARCHIVE_KEYS).checkpoint(eager=True)
    rejects = checked.where(F.col("reason").isNotNull()).select(*ARCHIVE_KEYS, "reason")
    if publication:
        rejects.write.mode("overwrite").parquet(f"{quarantine}/publication={publication}")
    else:
        rejects.write.mode("append").parquet(quarantine)
    valid = checked.where(F.col("reason").isNull()).select(*ARCHIVE_KEYS, "value")
    messages = to_messages(valid, F.col("value"), topic_name, headers=ARCHIVE_KEYS)
    if topic.startswith("kafka://"):  # a folder's offsets follow the lines in any case
        messages = messages.repartitionByRange(*ARCHIVE_KEYS).sortWithinPartitions(*ARCHIVE_KEYS)
    write_messages(messages, topic, order=ARCHIVE_KEYS, publication=publication)
    return valid


def publish_archive_files(spark: SparkSession, root: str, topic: str, quarantine: str, pattern: str = "*.json") -> DataFrame:
    """Publish the JSON-lines archive files below ``root``; returns what was published."""
    return publish_archive(read_line_files(spark, root, pattern), topic, quarantine)


def publish_archive_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the archive's valid lines to the topic; returns what was published."""
    work = fresh_dir(spark, "publish_archive_posts")
    return publish_archive(_archive(spark, tables_dir), f"{work}/topic", f"{work}/quarantine")


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that cannot be published, with the first reason that applies."""
    return rejected(_archive(spark, tables_dir), ARCHIVE_KEYS)
