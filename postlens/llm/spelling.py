"""Spelling variants: words one edit apart, found with grams of variable length.

A gram is a piece at the start or the end of a word.  Short grams stand in many words and
long ones in few, so the dictionary counts grams of several lengths, and every word is taken
apart where its two grams stand in the fewest words; grams that no word is taken apart into
are pruned.  One edit affects at most one of a word's two grams, so a near word holds the
other: the lists of both grams merged contain all near words, and a check of the edit
distance picks them out.

All joins merge sorted rows.  Taking words apart gives many times the rows that Spark expects
from the stored words, so it would collect the grams on the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import stored


def _grams(lengths: Column) -> Column:
    """The grams of a word at its start and end, with these lengths."""
    piece = lambda at_end, take: lambda size: F.struct(
        F.lit(at_end).alias("at_end"), size.alias("size"), take(F.col("word"), size).alias("gram"))
    return F.concat(F.transform(lengths, piece(False, F.left)), F.transform(lengths, piece(True, F.right)))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs among distinct words ``(word, n)`` of two
    letters or more that differ by one inserted, deleted or replaced letter, both ways round."""
    words = words.select("word", "n", F.length("word").alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    postings = words.select("*", F.explode(_grams(F.sequence(F.greatest(half - 3, F.lit(1)), half + 2))).alias("g")).select(
        "word", "n", "length", "g.*").where("size < length")
    dictionary = postings.groupBy("at_end", "gram").agg(F.count(F.lit(1)).alias("held_by"))

    # Where each word is taken apart: the start's size with the fewest words on both lists.
    sizes = postings.join(dictionary.hint("merge"), ["at_end", "gram"]).select(
        "word", "n", "length", F.when(F.col("at_end"), F.col("length") - F.col("size")).otherwise(F.col("size")).alias("cut"),
        "held_by", "at_end")
    cuts = sizes.groupBy("word", "n", "length", "cut").agg(F.sum("held_by").alias("lists"), F.count(F.lit(1)).alias("grams"))
    best = cuts.where("grams = 2").groupBy("word", "n", "length").agg(F.min_by("cut", F.struct("lists", "cut")).alias("cut"))
    asked = best.select(
        F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("length").alias("a_length"),
        F.explode(F.array(
            F.struct(F.lit(False).alias("at_end"), F.left("word", F.col("cut")).alias("gram")),
            F.struct(F.lit(True).alias("at_end"), F.right("word", F.col("length") - F.col("cut")).alias("gram")),
        )).alias("g"))
    asked = asked.select("a", "a_n", "g.*", F.explode(F.array("a_length", F.col("a_length") + 1)).alias("length"))

    once = (F.length("a") < F.col("length")) | (F.col("a") < F.col("word"))
    found = postings.join(asked.hint("merge"), ["at_end", "gram", "length"]).where(once & (F.levenshtein("a", "word", 1) == 1))
    pairs = stored(found.select("a", "a_n", F.col("word").alias("b"), F.col("n").alias("b_n")).distinct(), "near-words")
    return pairs.toDF("word", "n", "near", "near_n").union(pairs.select("b", "b_n", "a", "a_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to.  Every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(roots.join(further.hint("merge"), "root", "left").select("word", "root", "next"), "roots")
        if steps.where("next is not null").isEmpty():
            return roots
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least ``least_length``
    letters that occurs ``least_count`` times.

    ``words (word, n)`` holds occurrences; rows with the same word add up and NULL words are
    left out.  A word's form is the most frequent word one edit away (the first in code-point
    order among equals) if that occurs at least ``times`` as often (2 or more), else NULL.
    The root is the last word that forms lead to, or the word itself.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "words")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("first")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first)
    often = -F.col("first.order") >= times * F.col("n")
    judged = stored(counted.join(near.hint("merge"), "word", "left").select(
        "word", F.when(often, F.col("first.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("first.order")).alias("form_n")), "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
