"""Search-index sink: JSON documents with an id, written from executors per batch.

The folder transport stores each write batch under ``<index>/batch_id=N`` as JSON lines
``{"doc_id": ..., "source": ...}``.  Rewriting a batch folder replaces it, so a replayed
micro-batch is harmless, and the current version of a document is the one of its
highest batch.  ``es://host:port/index`` locations go through the public Elasticsearch
Spark connector when it is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.posts import JSON_TIMESTAMP_FORMAT, encode_json


def _es_parts(location: str) -> tuple[str, str]:
    nodes, _, index = location[len("es://"):].partition("/")
    return nodes, index


def write_documents(
    docs: DataFrame, location: str, batch_id: int, doc_id: Column, fields: list[str]
) -> None:
    """Write ``fields`` of every row as one JSON document with id ``doc_id``.

    Rows sharing an id in one batch must not occur; callers aggregate first.
    """
    out = docs.select(doc_id.cast("string").alias("doc_id"), encode_json(*fields).alias("source"))
    if location.startswith("es://"):
        nodes, index = _es_parts(location)
        (
            out.write.format("org.elasticsearch.spark.sql")
            .option("es.nodes", nodes)
            .option("es.resource", index)
            .option("es.mapping.id", "doc_id")
            .option("es.write.operation", "upsert")
            .mode("append")
            .save()
        )
        return
    out.write.mode("overwrite").json(f"{location.rstrip('/')}/batch_id={batch_id}")


def write_documents_and_rejects(
    rows: DataFrame, location: str, batch_id: int, doc_id: Column, fields: list[str], rejected: list[str]
) -> None:
    """Write rows that are ``valid`` as documents of a folder index and set the others aside
    beside them, with the columns ``rejected``, in one pass over the rows."""
    valid = F.col("valid")
    rows.select(
        "valid",
        F.when(valid, doc_id.cast("string")).alias("doc_id"),
        F.when(valid, encode_json(*fields)).alias("source"),
        *(F.when(~valid, F.col(c)).alias(c) for c in rejected),
    ).write.mode("overwrite").partitionBy("valid").json(f"{location.rstrip('/')}/batch_id={batch_id}")


def read_rejects(spark: SparkSession, location: str, schema_ddl: str) -> DataFrame:
    """The rows that ``write_documents_and_rejects`` set aside."""
    stored = spark.read.schema(f"doc_id STRING, {schema_ddl}, valid BOOLEAN").json(location)
    return stored.where("not valid").drop("doc_id", "valid", "batch_id")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every stored document version: ``doc_id``, ``source``, ``batch_id``."""
    stored = spark.read.schema("doc_id STRING, source STRING, batch_id BIGINT").json(location)
    return stored.where("doc_id is not null").select("doc_id", "source", "batch_id")


def read_current_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document id: its latest version's ``source``."""
    docs = read_documents(spark, location)
    return docs.groupBy("doc_id").agg(F.max_by("source", "batch_id").alias("source"))


def _expand_source(docs: DataFrame, schema_ddl: str) -> DataFrame:
    parsed = F.from_json("source", schema_ddl, {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    return docs.select("doc_id", parsed.alias("d")).select("doc_id", "d.*")


def read_current_fields(spark: SparkSession, location: str, schema_ddl: str) -> DataFrame:
    """Latest version of every document, with its JSON source expanded to columns."""
    return _expand_source(read_current_documents(spark, location), schema_ddl)


def read_written_once(spark: SparkSession, location: str, schema_ddl: str) -> DataFrame:
    """Like ``read_current_fields``, without a shuffle, for indexes whose writer never
    gives two batches the same document id."""
    return _expand_source(read_documents(spark, location), schema_ddl)
