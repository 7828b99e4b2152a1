"""Message topics: read and write records of the Kafka row shape.

A topic location is either ``kafka://host:port[,host:port]/topic`` (Spark's Kafka
connector, which must be on the classpath) or a folder of Parquet files holding records
``(topic, partition, offset, ts, key, value)``.  Both read into the same columns, so
every job downstream is transport-independent.

Publishing to a folder numbers the messages as a broker does: each takes its partition's next
offset.  One publisher at a time may write to a folder; any number may read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.posts import POST_FIELDS, post_fields, post_is_valid, post_variant
from postlens.operators.ranking import dense_position
from postlens.operators.rows import select_where
from postlens.session import move_folder, path_exists

TOPIC_SCHEMA_DDL = (
    "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY"
)
RECORD_COLUMNS = ("topic", "partition", "offset", "ts", "key", "value")
HEADERS_DDL = "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"


def _kafka_parts(location: str) -> tuple[str, str]:
    servers, _, topic = location[len("kafka://"):].partition("/")
    return servers, topic


def _from_kafka(df: DataFrame, headers: bool = False) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value", *["headers"] * headers
    )


def read_topic(
    spark: SparkSession, location: str, file_pattern: str | None = None, headers: bool = False
) -> DataFrame:
    """All records of a topic as a batch DataFrame, on request with their ``headers``."""
    if location.startswith("kafka://"):
        servers, topic = _kafka_parts(location)
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", str(headers).lower())
            .load()
        )
        return _from_kafka(raw, headers)
    reader = spark.read.schema(f"{TOPIC_SCHEMA_DDL}, {HEADERS_DDL}" if headers else TOPIC_SCHEMA_DDL)
    return _folder_options(reader, file_pattern).parquet(location)


def _folder_options(reader, file_pattern: str | None):
    # Every publication has its own folder inside the topic's.
    return reader.option("pathGlobFilter", file_pattern) if file_pattern else reader.option("recursiveFileLookup", "true")


def last_offsets(records: DataFrame) -> list[tuple[str, int, int]]:
    """``(topic, partition, greatest offset)``: one row per partition of the topic."""
    return [tuple(r) for r in records.groupBy("topic", "partition").agg(F.max("offset")).collect()]


def _start_offsets(spark: SparkSession, location: str, file_pattern: str | None, progress: str) -> list:
    """Where a folder topic ended when the query with this ``progress`` folder first started."""
    saved = f"{progress.rstrip('/')}_start"
    if not path_exists(spark, saved):
        ends = last_offsets(read_topic(spark, location, file_pattern))
        rows = spark.createDataFrame(ends, "topic STRING, partition INT, offset BIGINT").coalesce(1)
        staged = f"{saved}-{uuid.uuid4().hex}"
        rows.write.parquet(staged)
        move_folder(spark, staged, saved)
    return spark.read.schema("topic STRING, partition INT, offset BIGINT").parquet(saved).collect()


def read_topic_stream(
    spark: SparkSession,
    location: str,
    file_pattern: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int = 200,
    max_records_per_trigger: int = 5_000_000,
    progress: str | None = None,
) -> DataFrame:
    """A topic as a streaming DataFrame.

    ``starting_offsets='latest'`` passes over the records that the topic holds when the
    query first starts.  Kafka keeps that place in the query's checkpoint; for a folder
    name the checkpoint as ``progress``, and the place is saved beside it, so a restart
    also takes up what arrived in between.

    A Kafka topic is read by at least as many tasks as the cluster has task slots (large
    topic partitions are split by offset range, without a shuffle).  A folder transport
    replays every file once, in arrival order.  Both limits only cut the work into
    micro-batches of bounded size; every record is read.
    """
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    if location.startswith("kafka://"):
        servers, topic = _kafka_parts(location)
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("maxOffsetsPerTrigger", str(max_records_per_trigger))
            .option("minPartitions", str(spark.sparkContext.defaultParallelism))
            # Spark gives every query its own consumer group; the prefix names the library.
            .option("groupIdPrefix", "postlens")
            .option("failOnDataLoss", "true")
            .load()
        )
        return _from_kafka(raw)
    reader = _folder_options(spark.readStream.schema(TOPIC_SCHEMA_DDL), file_pattern)
    records = reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(location)
    if starting_offsets == "latest":
        if progress is None:
            raise ValueError("name the checkpoint as progress to start a folder topic at its latest offset")
        for topic, partition, offset in _start_offsets(spark, location, file_pattern, progress):
            old = (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") <= offset)
            records = records.where(~old)
    return records


def _parsed(records: DataFrame) -> DataFrame:
    # The JSON parse gets its own projection; every later step reads the ``_v`` column.
    return records.withColumn("_v", post_variant(F.col("value")))


def decode_records(records: DataFrame) -> DataFrame:
    """Records with ``valid`` plus the ten post fields (NULL for invalid records).

    A record is valid when its value is UTF-8 text holding one JSON object whose counts
    are absent, null or JSON integers.  Each value is parsed once.
    """
    v = F.col("_v")
    valid = post_is_valid(v)
    fields = [F.when(valid, c).alias(f) for c, f in zip(post_fields(v), POST_FIELDS)]
    return _parsed(records).select(*records.columns, valid.alias("valid"), *fields)


def valid_posts(records: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Decoded records that hold a valid post, with ``partition``, ``offset``, ``ts`` and
    the named post fields; only these are extracted from the JSON value."""
    keep = [c for c in records.columns if c not in ("key", "value")]
    v = F.col("_v")
    wanted = [c for c, f in zip(post_fields(v), POST_FIELDS) if f in fields]
    return select_where(_parsed(records), post_is_valid(v), [*keep, *wanted])


def to_messages(df: DataFrame, value: Column, topic: str, headers: Sequence[str] = ()) -> DataFrame:
    """Keyless UTF-8 messages for ``topic`` from a JSON text column.  The columns named in
    ``headers`` travel beside the value, as text."""
    header = lambda name: F.struct(
        F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value"))
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.array(*map(header, headers)).cast(HEADERS_DDL.partition(" ")[2]).alias("headers"),
        *headers,
    )


def write_messages(
    messages: DataFrame,
    location: str,
    order: Sequence[str] = (),
    publication: str | None = None,
    partitions: int = 4,
) -> None:
    """Publish a batch of messages (``topic``, ``key``, ``value`` and any ``headers``).

    In a folder every message takes the next offset of its partition; there are as many
    partitions as the topic has, or ``partitions`` in a new one.  Offsets follow the columns
    ``order``, which must order the messages uniquely.  A ``publication`` name makes a repeat
    harmless: what was published under it before is not published again.
    """
    headers = [c for c in messages.columns if c == "headers"]
    if location.startswith("kafka://"):
        servers, topic = _kafka_parts(location)
        (
            messages.select("key", "value", *headers)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("includeHeaders", "true")
            .save()
        )
        return
    spark = messages.sparkSession
    target = f"{location.rstrip('/')}/{publication or uuid.uuid4().hex}"
    if path_exists(spark, target):
        return
    stored = last_offsets(read_topic(spark, location)) if path_exists(spark, location) else []
    next_offsets = dict.fromkeys(range(partitions) if not stored else {partition for _, partition, _ in stored}, 0)
    for _, partition, offset in stored:
        next_offsets[partition] = max(next_offsets[partition], offset + 1)
    # Dealt in turn to the partitions: dense positions give dense offsets in each.
    count = len(next_offsets)
    place = F.element_at(
        F.array(*(F.struct(F.lit(p).alias("partition"), F.lit(o).cast("bigint").alias("offset"))
                  for p, o in sorted(next_offsets.items()))),
        (F.col("_position") % count + 1).cast("int"))
    records = dense_position(messages, [F.col(c) for c in order], "_position").select(
        "topic",
        place["partition"].alias("partition"),
        (place["offset"] + F.floor(F.col("_position") / count)).alias("offset"),
        F.current_timestamp().alias("ts"),
        "key",
        "value",
        *headers,
    )
    # Readers pass over names with an underscore; moved at once, records appear together.
    staged = f"{location.rstrip('/')}/_{uuid.uuid4().hex}"
    records.write.parquet(staged)
    move_folder(spark, staged, target)
