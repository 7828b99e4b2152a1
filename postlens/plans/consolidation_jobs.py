"""Jobs that bring the posts of several sources together: the landed table, the topic,
the archive and the statuses fetched from the search API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.posts import API_FIELDS, POST_FIELDS, parse_created_at
from postlens.plans.post_jobs import flatten_status
from postlens.session import fresh_dir, spread_for_row_work
from postlens.sources.tables import read_table
from postlens.sources.topic import decode_records, valid_posts

COMPARED_FIELDS = API_FIELDS[1:] + ("created_at",)


def compare_posts(table: DataFrame, records: DataFrame) -> DataFrame:
    """``(id_str, table_rows, topic_records, differs)`` for every post id of the landed
    ``table`` or of the topic's valid ``records``.

    ``differs`` lists the fields of which the two sides share no value (NULL equals
    NULL); it is NULL when one side lacks the post.  Rows are first combined per id,
    field and value, so a post repeated very often is reduced before every shuffle.  Only
    counts and the fields in which the sides agree then go to the post's row.
    """
    sides = [
        (table.where(F.col("id_str").isNotNull()), 1, 0),
        (valid_posts(records, ("id_str", *COMPARED_FIELDS)).where(F.col("id_str").isNotNull()), 0, 1),
    ]
    values = F.posexplode(F.array(*(F.col(f).cast("string") for f in COMPARED_FIELDS))).alias("field", "value")
    of_side = [
        df.select("id_str", F.lit(in_table).alias("t"), F.lit(in_topic).alias("r"), values)
        for df, in_table, in_topic in sides]
    by_value = of_side[0].unionByName(of_side[1]).groupBy("id_str", "field", "value").agg(
        F.sum("t").alias("t"), F.sum("r").alias("r"))
    # Every row has each field once, so the first field's rows are the post's rows.
    counted, shared = F.col("field") == 0, (F.col("t") > 0) & (F.col("r") > 0)
    by_post = by_value.where(counted | shared).groupBy("id_str").agg(
        F.sum(F.when(counted, F.col("t"))).alias("table_rows"), F.sum(F.when(counted, F.col("r"))).alias("topic_records"),
        *(F.bool_or(shared & (F.col("field") == i)).alias(f) for i, f in enumerate(COMPARED_FIELDS)))
    on_both = (F.col("table_rows") > 0) & (F.col("topic_records") > 0)
    differs = F.array_compact(F.array(*(F.when(~F.col(f), F.lit(f)) for f in sorted(COMPARED_FIELDS))))
    return by_post.select("id_str", "table_rows", "topic_records", F.when(on_both, differs).alias("differs"))


def reconcile_topic_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that the landed table or the topic lacks, and fields in which they disagree."""
    records = spread_for_row_work(read_table(spark, tables_dir, "topic_messages"))
    return compare_posts(read_table(spark, tables_dir, "tweets"), records)


def _archive_records(lines: DataFrame) -> DataFrame:
    return lines.select(F.encode("line", "UTF-8").alias("value"))


def gather_records(
    table: DataFrame, topic: DataFrame, archive_lines: DataFrame, statuses: DataFrame
) -> DataFrame:
    """The records of all four sources in one shape: ``source``, ``valid``, the ten post
    fields, and the raw ``value`` of what cannot be decoded."""
    decoded = [
        (decode_records(topic.select("value")), "topic"),
        (decode_records(_archive_records(archive_lines)), "archive"),
    ]
    missing = {"created_at": F.lit(None).cast("string"), "coordinates": F.lit(None).cast("string")}
    stored = [(table, "table"), (flatten_status(statuses).withColumns(missing), "api")]
    parts = [
        df.select(F.lit(name).alias("source"), "valid", *POST_FIELDS, F.when(~F.col("valid"), F.col("value")).alias("value"))
        for df, name in decoded
    ] + [
        df.select(F.lit(name).alias("source"), F.lit(True).alias("valid"), *POST_FIELDS,
                  F.lit(None).cast("binary").alias("value"))
        for df, name in stored
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


def consolidated(records: DataFrame) -> DataFrame:
    """One row per post id of ``records (source, <post fields>)``.

    Counts are the largest known ones and ``created_at`` the earliest known time.  The
    text fields come together from the record with most retweets; ties go to the greatest
    values, so a rerun gives the same table.
    """
    texts = ("username", "tweet", "location", "lang", "coordinates")
    best = F.max(F.struct(F.coalesce("retweet_count", F.lit(-(1 << 63))).alias("order"), *texts)).alias("best")
    return records.where(F.col("id_str").isNotNull()).groupBy("id_str").agg(
        best, F.min(parse_created_at(F.col("created_at"))).alias("created_at"),
        *(F.max(c).alias(c) for c in ("retweet_count", "favorite_count", "followers_count")),
        F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("source")).alias("sources"),
    ).select("id_str", *(f"best.{c}" for c in texts), "created_at", "retweet_count", "favorite_count",
             "followers_count", "records", "sources")


def consolidate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the posts table of all sources, one row per post, and return it as stored.

    Every record is decoded once into a staging folder; those that cannot be decoded stay
    there below ``valid=false`` with their source and raw value.
    """
    tables = [read_table(spark, tables_dir, t) for t in ("tweets", "topic_messages", "archive_lines", "raw_statuses")]
    tables[1:3] = map(spread_for_row_work, tables[1:3])
    work = fresh_dir(spark, "consolidate_posts")
    gathered = gather_records(*tables)
    gathered.write.partitionBy("valid").parquet(f"{work}/records")
    staged = spark.read.schema(gathered.drop("valid").schema.add("valid", "string")).parquet(f"{work}/records")
    consolidated(staged.where("valid = 'true'")).write.parquet(f"{work}/posts")
    return spark.read.parquet(f"{work}/posts")
