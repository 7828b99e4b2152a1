"""Mixing document sources to target weights with exact word budgets.

Each document gets a hash-random key; a source's documents in key order form one long
stream of words, and the mix takes the stream up to the source's budget, starting again
from the top for further epochs.  The position of every document in its stream comes from
two short prefix sums: one over ranges of keys, one inside each range.  Keys are uniform,
so the ranges of a source hold equal shares of it and a huge source spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import stored
from postlens.session import maybe_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12  # 4096 key ranges per source


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """``(source, source_no, source_size, target)`` from ``sizes (source, size)``.

    Sources in order of their code points, NULL last, take ``weights`` in turn and share
    the size of all documents by weight.  A target stops at ``most_epochs`` times its
    source's size and the excess goes to the others by weight.  Sources are few; one row
    for each is all that these global windows see.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    most = F.col("source_size") * most_epochs
    sources = totals.withColumn("source_no", number).withColumn("weight", weight).withColumn("most", most)
    # From the source that reaches its limit first: what is left over the weights left.
    # The share rises while sources stop at their limits and falls after, so its peak holds.
    left = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    used = F.sum("most").over(everything) - F.sum("most").over(left)
    share = (F.sum("source_size").over(everything) - used) / F.sum("weight").over(left)
    return (
        sources.withColumn("share", share).withColumn("share", F.max("share").over(everything))
        .select("source", "source_no", "source_size",
                F.least(F.col("most").cast("double"), F.col("weight") * F.col("share")).alias("target"))
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = (1, 2, 3), most_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """``(doc_id, text_hash, size, source_size, target, taken)`` per document: its words,
    its source's words and budget, and the words that the mix takes from it, repeats
    counted.

    The taken words of a source add up to its target, rounded.  The document in which
    the budget ends is taken in part.  NULL and empty texts have size 0 and nothing is
    taken from them; NULL sources form one source; repeated rows count as often as they
    stand.  The same rows and seed give the same mix.
    """
    sized = stored(
        documents.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash")),
        "sizes")
    targets = stored(source_targets(sized, weights, most_epochs), "targets")
    key = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    keyed = (
        sized.alias("d").join(maybe_broadcast(targets).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "text_hash", "size", "source_no", "source_size", "target", key.alias("key"))
        .withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    )
    ranges = keyed.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
    before = F.sum("range_size").over(Window.partitionBy("source_no").orderBy("range")) - F.col("range_size")
    starts = ranges.select("source_no", "range", before.alias("range_start"))
    inside = Window.partitionBy("source_no", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("range_start") + F.sum("size").over(inside) - F.col("size")
    budget = F.round("target").cast("bigint")
    taken = sum(
        F.greatest(F.lit(0), F.least("size", budget - epoch * F.col("source_size") - F.col("start")))
        for epoch in range(most_epochs))
    return keyed.join(starts, ["source_no", "range"]).withColumn("start", start).select(
        "doc_id", "text_hash", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``documents`` as ``mix`` takes them: one row for each whole copy, and
    one with the first words of the document in which a source's budget ends."""
    same = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    mix = mix.where("taken > 0").select(
        "doc_id", "text_hash", F.struct("size", "taken").alias("part"))
    mix = mix.withColumn("row", F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.desc("part"))))
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = rows.withColumn("row", F.row_number().over(same))
    d, m = rows.alias("d"), mix.alias("m")
    joined = d.join(m, F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
                    & (F.col("d.text_hash") == F.col("m.text_hash")) & (F.col("d.row") == F.col("m.row")))
    size, taken = F.col("part.size"), F.col("part.taken")
    copies = F.transform(F.sequence(F.lit(1), F.ceil(taken / size)), lambda c: F.least(size, taken - (c - 1) * size))
    first_words = F.array_join(
        F.slice(F.regexp_extract_all("document.text", F.lit(WORD_PATTERN), F.lit(0)), 1, F.col("words").cast("int")), " ")
    text = F.when(F.col("words") == size, F.col("document.text")).otherwise(first_words)
    taken_rows = joined.select("document", "part", F.explode(copies).alias("words")).withColumn("text", text)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return taken_rows.select(*(changed.get(c, F.col("document").getField(c)).alias(c) for c in documents.columns))
