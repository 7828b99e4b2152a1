"""Estimates with bounded memory per task: sketches merged across partitions.

- distinct words per language: HyperLogLog++ (``approx_count_distinct``),
- most frequent words: a frequent-items sketch (``approx_top_k``),
- follower quantiles per language: Greenwald-Khanna summaries (``percentile_approx``).

Each keeps a fixed-size summary per group and task and merges summaries in the final
aggregation, so no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.words import text_words
from postlens.session import spread_for_row_work
from postlens.sources.tables import read_table


def _words(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    posts = spread_for_row_work(read_table(spark, tables_dir, "tweets"))
    return text_words(posts, "tweet", read_table(spark, tables_dir, "stop_words"), keep=keep)


def approx_distinct_words_per_lang(
    spark: SparkSession, tables_dir: str, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated vocabulary size of each post language (NULL language is one group)."""
    return _words(spark, tables_dir, ["lang"]).groupBy("lang").agg(
        F.approx_count_distinct("word", relative_sd).alias("distinct_words")
    )


def approx_top_words(
    spark: SparkSession, tables_dir: str, k: int = 100, tracked: int = 100_000
) -> DataFrame:
    """Estimated hundred most frequent words with estimated counts, ranked 1..k.

    The frequent-items sketch tracks ``tracked`` items per task; its count error is a
    small fraction of all words (about 3.5 / tracked of the total).
    """
    words = _words(spark, tables_dir, [])
    top = words.agg(F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked)).alias("top"))
    items = top.select(F.posexplode("top").alias("i", "t"))
    return items.select(
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("t.item").alias("word"),
        F.col("t.count").cast("bigint").alias("number"),
    )


def approx_follower_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimated quartiles and 99th percentile of follower counts per language."""
    posts = read_table(spark, tables_dir, "tweets").where(F.col("followers_count").isNotNull())
    shares = [0.25, 0.5, 0.75, 0.99]
    # A quantile q is the value at position ceil(q n) - 1, which for a small group can be
    # a whole position below p (n - 1); the value for p + 0.005 is then the nearer one.
    asked = [q for p in shares for q in (p, p + 0.005)]
    groups = posts.groupBy("lang").agg(
        F.percentile_approx("followers_count", asked, accuracy).alias("q"), F.count("*").alias("n"))
    off = lambda q, p: F.abs(F.ceil(F.lit(q) * F.col("n")) - 1 - F.lit(p) * (F.col("n") - 1))
    return groups.select("lang", *[
        F.when(off(p + 0.005, p) < off(p, p), F.col("q")[2 * i + 1]).otherwise(F.col("q")[2 * i])
        .cast("bigint").alias(f"p{round(100 * p)}") for i, p in enumerate(shares)])
