"""Ready-made jobs of (spark, tables_dir) over the tables of web text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    contamination,
    line_dedup,
    mixing,
    quality,
    repeated_bytes,
    simhash,
    text_search,
    token_files,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from postlens.session import fresh_dir
from postlens.sources.tables import read_table

PAGE_RULES = (
    url_filter.UrlRule("allow", "org"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), PAGE_RULES)


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read all records back by their index."""
    folder = fresh_dir(spark, "archives")
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 3-word shingles are at most two bits
    apart."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that their sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), (1, 2, 3), most_epochs=3).drop("text_hash")


def word_tokenizer_file() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as sequence files, then read them back."""
    folder = fresh_dir(spark, "tokens")
    index = token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, word_tokenizer_file())
    return token_files.read_token_files(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find verbatim and edited copies of benchmark items in all documents."""
    return contamination.find_copies(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity as the labels mark it."""
    return toxicity.score_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document: 0 for poor text, 1 for good text that is toxic, 2 for good
    and clean text; good text is selected."""
    labels = read_table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return quality.grade_documents(
        read_table(spark, tables_dir, "documents"), labels.select("doc_id", grade.alias("grade")), grades=3)


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the passages that an earlier one holds."""
    return line_dedup.remove_shared_passages(read_table(spark, tables_dir, "documents"))


def document_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 100-byte string that stands earlier in the corpus; what is left of each
    document is given by its checksum."""
    cut = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"), least_bytes=100)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return text_search.best_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)
