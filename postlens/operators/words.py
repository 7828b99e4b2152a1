"""Word-level operators: tokenize cleaned text, drop stop words, count words and pairs.

All of them are plain DataFrame transforms, so they apply to batch and streaming
DataFrames alike.  Counting is a ``groupBy`` whose partial (map-side) aggregation
absorbs very frequent words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, split_words, strip_punctuation
from postlens.session import maybe_broadcast, row_count_at_most

# Stop lists up to this size are inlined into the plan as a hash set (no join at all).
INLINE_STOP_WORDS_LIMIT = 10_000


def exclude_words(df: DataFrame, word_col: str, stop_words: DataFrame | None) -> DataFrame:
    """Drop rows whose ``word_col`` equals an entry of ``stop_words.word`` (exact match).

    A small list becomes an ``INSET`` predicate evaluated inside generated code; a large
    one is applied as a left-anti join (broadcast only when its size is proven small).
    """
    if stop_words is None:
        return df
    words = stop_word_set(stop_words)
    if words is not None:
        return df.where(~F.col(word_col).isin(sorted(words))) if words else df
    stop_words = stop_words.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull())
    return df.join(
        maybe_broadcast(stop_words.distinct()),
        F.col(word_col) == F.col("_stop"),
        "left_anti",
    )


def stop_word_set(stop_words: DataFrame, limit: int = INLINE_STOP_WORDS_LIMIT) -> frozenset[str] | None:
    """The stop list as a set when it has at most ``limit`` entries, else None.

    Only a list proven that small is brought to the driver.
    """
    words = stop_words.select("word").where(F.col("word").isNotNull())
    if not row_count_at_most(words, limit):
        return None
    return frozenset(r[0] for r in words.distinct().collect())


def cleaned_tokens(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per space-separated word of the cleaned text (``token``), with ``keep``."""
    return df.select(*keep, F.explode(split_words(clean_text(F.col(text_col)))).alias("token"))


def text_words(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame | None,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """The counted words of each row: cleaned, split, punctuation removed, stop words
    dropped.  One output row (``word`` plus ``keep``) per kept word occurrence."""
    tokens = cleaned_tokens(df, text_col, keep)
    words = tokens.select(*keep, strip_punctuation(F.col("token")).alias("word")).where(
        F.col("word") != ""
    )
    return exclude_words(words, "word", stop_words)


def kept_words(tokens: Column, stop: frozenset[str]) -> Column:
    """The words of a token array that ``text_words`` keeps: punctuation removed, empty
    words and words in ``stop`` dropped."""
    stripped = F.transform(tokens, lambda t: strip_punctuation(t))
    listed = sorted(stop)
    return F.filter(stripped, lambda w: (w != "") & ~w.isin(listed) if listed else w != "")


def count_words(words: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word (and per ``by`` columns) as ``number``."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("number"))


def adjacent_pairs(words: Column) -> Column:
    """Array of ``(first, second)`` structs for neighbouring elements of an array."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(F.slice(words, 1, n).alias("first"), F.slice(words, 2, n).alias("second"))


def count_bigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of each ordered pair of neighbouring cleaned words inside one text.

    The words are a column of their own, so that a text is cleaned once and not for every
    part of the pairs' expression."""
    words = df.select(split_words(clean_text(F.col(text_col))).alias("words"))
    pairs = words.select(F.inline(adjacent_pairs(F.col("words"))))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("number"))
