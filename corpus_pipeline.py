"""From raw documents to token files: the stages of a training corpus, in order.

Every stage takes (spark, docs, tables_dir) and works on all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import contamination, mixing, simhash, token_files, toxicity
from postlens.llm.common import stored
from postlens.llm.jobs import word_tokenizer_file
from postlens.session import fresh_dir
from postlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, scores below one half.

    NULL and empty texts stay, as do repeated rows; without labels of both kinds nothing goes."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates, the one with the smallest doc_id.

    Texts without words, NULL among them, are one group; of repeated rows one stays."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item.

    NULL and empty texts hold none, and NULL and empty items are never copied."""
    return contamination.without_copies(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Documents without a source are a source of their own; texts without words add nothing
    to the mix and are left out."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs, (1, 2, 3), most_epochs=3))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents; returns the place of each document in them.

    Documents without an id come first; a text without words is an end id alone."""
    folder = fresh_dir(spark, "corpus-tokens")
    index = token_files.write_token_files(docs, folder, word_tokenizer_file())
    return index.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


STAGES = [
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
