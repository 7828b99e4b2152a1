"""Table basics: generated sources, declared tables and sinks, SQL over views.

Generated tables come from ``spark.range``, so they are split over tasks like any scan;
their text column is a repeatable hash of the row number, identical across retries and
partitionings.  Sinks are catalog tables declared by schema; inserts go by position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import fresh_dir
from postlens.sources.tables import declare_table, read_table, table_path, table_shape

SEQUENCE_ZIPPED_SQL = """
SELECT CAST(1 + i AS BIGINT) AS id, CAST(4 + i AS BIGINT) AS data
FROM range((SELECT COUNT(*) FROM ticks)) r(i)
"""

SQL_VIEW_INSERT_SQL = "SELECT entry_id, name, country, revenue FROM revenue_entries"

DECLARED_TABLE_READ_SQL = "SELECT tick_id, id, data, emitted_at FROM ticks"

# The posts table's shape from DuckDB's catalog, with its type names written as Spark's.
TWEET_TABLE_SHAPE_SQL = """
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       (SELECT COUNT(*) FROM tweets) AS row_count,
       CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'tweets') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'tweets'
"""


def sequence(spark: SparkSession, n: int, starts: dict[str, int], types: dict[str, str] | None = None) -> DataFrame:
    """``n`` rows whose columns run through integer ranges in step: row ``i`` holds
    ``start + i`` in every column."""
    types = types or {}
    base = spark.range(n)
    return base.select(*[(F.col("id") + F.lit(s)).cast(types.get(c, "bigint")).alias(c) for c, s in starts.items()])


def random_text(row_number: Column, seed: str = "postlens") -> Column:
    """A repeatable pseudo-random text per row (SHA-256 of seed and row number)."""
    return F.sha2(F.concat_ws(":", F.lit(seed), row_number.cast("string")), 256)


def declare_sink(spark: SparkSession, name: str, schema_ddl: str, location: str) -> None:
    """Create an empty catalog table with a schema at a location, for inserts."""
    spark.sql(f"CREATE TABLE `{name}` ({schema_ddl}) USING parquet LOCATION '{location}'")


def insert_by_position(df: DataFrame, table: str) -> DataFrame:
    """Insert rows into a declared table matching columns by position; returns the table."""
    df.write.insertInto(table)
    return df.sparkSession.table(table)


def _insert_and_drop(df: DataFrame, schema_ddl: str, name: str) -> DataFrame:
    """Insert into a new sink declared for this run and return the stored rows; the
    table leaves the catalog, its files stay."""
    spark = df.sparkSession
    sink, location = f"{name}_{uuid.uuid4().hex[:10]}", fresh_dir(spark, name)
    declare_sink(spark, sink, schema_ddl, location)
    insert_by_position(df, sink)
    spark.sql(f"DROP TABLE `{sink}`")
    return spark.read.schema(schema_ddl).parquet(location)


def _count(spark: SparkSession, tables_dir: str, name: str) -> int:
    return read_table(spark, tables_dir, name).count()


def sequence_zipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many rows as ``ticks`` has, with id from 1 and data from 4 advancing together."""
    n = _count(spark, tables_dir, "ticks")
    return sequence(spark, n, {"id": 1, "data": 4})


def sequence_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate ids 1..n with random text, add one to the id and insert by position into
    a sink declared as (id INT, data STRING); returns the sink's rows."""
    n = _count(spark, tables_dir, "ticks")
    source = sequence(spark, n, {"id": 1}, {"id": "int"}).withColumn("data", random_text(F.col("id")))
    name = f"numbered_{uuid.uuid4().hex[:10]}"
    source.createOrReplaceTempView(name)
    numbered = spark.table(name).select((F.col("id") + 1).cast("int"), "data")
    return _insert_and_drop(numbered, "id INT, data STRING", "sequence_sink")


def sql_view_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register revenue entries as a view, select them in SQL and insert the result by
    position into a declared sink table; returns the sink's rows."""
    view = f"revenue_view_{uuid.uuid4().hex[:10]}"
    read_table(spark, tables_dir, "revenue_entries").createOrReplaceTempView(view)
    selected = spark.sql(f"SELECT * FROM {view}")
    return _insert_and_drop(selected, "entry_id BIGINT, name STRING, country STRING, revenue BIGINT", "revenue_sink")


def declared_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the stored readings as a named table by schema and location, read by name."""
    name = f"ticks_{uuid.uuid4().hex[:10]}"
    return declare_table(
        spark,
        name,
        "tick_id BIGINT, id BIGINT, data TINYINT, emitted_at TIMESTAMP",
        table_path(tables_dir, "ticks"),
    )


def tweet_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, types and positions of the posts table's columns with its row count."""
    return table_shape(read_table(spark, tables_dir, "tweets"))
