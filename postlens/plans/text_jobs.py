"""Batch text analytics over the posts table: cleaning, word counts and their variants.

Every job takes ``(spark, tables_dir)``, reads the ``tweets`` and ``stop_words`` tables
stored there and returns a DataFrame.  The building blocks live in
``postlens.functions.text`` and ``postlens.operators.words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import udfs
from postlens.functions.text import clean_text, cleaning_audit, split_words
from postlens.operators.ranking import top_k_per_group
from postlens.operators.words import (
    count_bigrams,
    count_words,
    exclude_words,
    kept_words,
    stop_word_set,
    text_words,
)
from postlens.session import fresh_dir, spread_for_row_work
from postlens.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Text cleaning is the costly part of every job here: spread it over all cores.
    return spread_for_row_work(read_table(spark, tables_dir, "tweets"))


def _stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's text cleaned for word counting (one row per post row)."""
    posts = _posts(spark, tables_dir)
    return posts.select("id_str", clean_text(F.col("tweet")).alias("clean_text"))


def text_clean_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's text after every cleaning step, to audit the cleaner on real data."""
    posts = _posts(spark, tables_dir)
    return posts.select("id_str", "tweet", *cleaning_audit(F.col("tweet")))


def word_frequencies(posts: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """``(word, number)`` over every row of ``posts.tweet``; repeated rows count again."""
    return count_words(text_words(posts, "tweet", stop_words))


def write_word_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write word counts as a Parquet table and return the stored table."""
    counts.write.mode("overwrite").parquet(path)
    return counts.sparkSession.read.parquet(path)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over all posts, written as a table in the shared work folder."""
    counts = word_frequencies(_posts(spark, tables_dir), _stop_words(spark, tables_dir))
    return write_word_counts(counts, fresh_dir(spark, "word_count"))


def udf_word_frequencies(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``word_frequencies`` through the Python extension points: native cleaning, words from a table function, punctuation stripped by a scalar function
    and stop words dropped by a predicate object.  Same result, slower path."""
    stop = stop_word_set(stop_words)
    cleaned = posts.select(clean_text(F.col("tweet")).alias("clean"))
    words = udfs.split_words_lateral(cleaned, "clean").select(udfs.strip_punctuation_udf(F.col("word")).alias("word"))
    words = words.where(F.col("word") != "")
    if stop is None:
        # A stop list too large to ship with the function goes through the join instead.
        return count_words(exclude_words(words, "word", stop_words))
    return count_words(words.where(udfs.word_filter_udf(stop)(F.col("word"))))


def udf_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over all posts computed with Python user functions."""
    return udf_word_frequencies(_posts(spark, tables_dir), _stop_words(spark, tables_dir))


def word_count_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per post language (NULL language is one group)."""
    words = text_words(_posts(spark, tables_dir), "tweet", _stop_words(spark, tables_dir), keep=["lang"])
    return count_words(words, by=["lang"])


def top_words_per_lang(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each language, ties by word."""
    counts = word_count_by_lang(spark, tables_dir)
    ranked = top_k_per_group(counts, ["lang"], [F.desc("number"), F.asc("word")], k)
    return ranked.select("lang", F.col("rank").cast("int"), "word", "number")


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of neighbouring word pairs in cleaned post text (stop words kept)."""
    return count_bigrams(_posts(spark, tables_dir), "tweet")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: distinct posts holding it and total occurrences.

    Occurrences are first reduced per (word, post) so the distinct-post count is a
    plain count over already-aggregated rows, not a distinct aggregate over raw words.
    """
    words = text_words(_posts(spark, tables_dir), "tweet", _stop_words(spark, tables_dir), keep=["id_str"])
    per_post = words.groupBy("word", "id_str").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("word").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").alias("number")
    )


def text_clean_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: rows, NULL texts, texts cleaned to nothing, tokens and kept words.

    Each text is cleaned once.  With a stop list small enough to inline, the kept words
    are counted per row from the same token array, so the whole job is one scan and one
    aggregation; a larger list goes through the word-level anti-join instead.
    """
    posts = _posts(spark, tables_dir)
    stop_words = _stop_words(spark, tables_dir)
    stop = stop_word_set(stop_words)
    cleaned = posts.select("lang", F.col("tweet").isNull().alias("null_text"), clean_text(F.col("tweet")).alias("clean"))
    tokens = split_words(F.col("clean"))
    per_row = cleaned.select(
        "lang",
        "null_text",
        (F.col("clean") == "").alias("empty_clean"),
        F.size(tokens).alias("tokens"),
        *([] if stop is None else [F.size(kept_words(tokens, stop)).alias("kept_words")]),
    )
    aggs = [
        F.count(F.lit(1)).alias("posts"),
        F.count_if("null_text").alias("null_text"),
        F.count_if(F.coalesce("empty_clean", F.lit(False))).alias("empty_clean"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
    ]
    if stop is not None:
        aggs.append(F.coalesce(F.sum("kept_words"), F.lit(0)).cast("bigint").alias("kept_words"))
        return per_row.groupBy("lang").agg(*aggs)
    row_stats = per_row.groupBy("lang").agg(*aggs)
    kept = text_words(posts, "tweet", stop_words, keep=["lang"]).groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept_words")
    )
    return row_stats.join(kept, row_stats["lang"].eqNullSafe(kept["lang"]), "left").select(
        row_stats["lang"],
        "posts",
        "null_text",
        "empty_clean",
        "tokens",
        F.coalesce("kept_words", F.lit(0)).cast("bigint").alias("kept_words"),
    )


def user_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each account's ``k`` most used words, ties by word."""
    posts = _posts(spark, tables_dir).where(F.col("username").isNotNull())
    counts = count_words(text_words(posts, "tweet", _stop_words(spark, tables_dir), keep=["username"]), by=["username"])
    ranked = top_k_per_group(counts, ["username"], [F.desc("number"), F.asc("word")], k)
    return ranked.select("username", F.col("rank").cast("int"), "word", "number")
