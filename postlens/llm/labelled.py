"""Bounded samples of labelled documents to fit text classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_CHARS = 30_000_000  # of each label's texts that are learned from


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents kept for evaluation, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled_texts(documents: DataFrame, labels: DataFrame, label: Column, per_label: int,
                   most_chars: int = MOST_CHARS) -> list[tuple[int, str]]:
    """``(label, text)`` of at most ``per_label`` documents of each label, never held-out
    ones, chosen by a hash of their ids.  Texts go to the driver, so each label's also stop
    at ``most_chars`` characters in all; one that is longer by itself is passed over."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labels.select("doc_id", label.cast("int").alias("label")).where(F.col("label").isNotNull() & ~held_out())
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = documents.select("doc_id", "text").where("text is not null")
    sizes = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.sum(F.length("text")).alias("chars"))
    sizes = sizes.where(F.col("chars") <= most_chars).withColumn("so_far", F.sum("chars").over(order))
    fitting = sizes.where(F.col("so_far") <= most_chars).select("doc_id", "label")
    rows = texts.join(F.broadcast(fitting), "doc_id").select("doc_id", "label", "text")
    return [(row.label, row.text) for row in sorted(rows.collect(), key=lambda r: (r.doc_id, r.text))]


def numbered_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts, the texts as word numbers in a row, and the number
    of words of each text."""
    numbers: dict[str, int] = {}
    rows = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in text.split()), np.int32) for text in texts]
    return list(numbers), np.concatenate(rows) if rows else np.empty(0, np.int32), np.array([len(r) for r in rows], int)
