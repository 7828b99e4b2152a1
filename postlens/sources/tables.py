"""Stored tables: Parquet folders, declared tables, headerless CSV files and table shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from postlens.session import is_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder that holds the files of the stored table ``name`` and the pattern of their
    names, for streams, which read folders.  A table is a single file or a folder of files."""
    path = table_path(tables_dir, name)
    return (path, "*") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def declare_table(
    spark: SparkSession, name: str, schema_ddl: str, location: str, fmt: str = "parquet"
) -> DataFrame:
    """Declare stored data as a named temporary table from a schema and a location, then
    read it back by name through the table API."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({schema_ddl}) "
        f"USING {fmt} OPTIONS (path '{location}')"
    )
    return spark.table(name)


def declare_table_from_descriptor(
    spark: SparkSession, name: str, fmt: str, schema: StructType | str, options: dict[str, str]
) -> DataFrame:
    """Declare a temporary table from a connector name, a schema and options."""
    df = spark.read.format(fmt).schema(schema).options(**options).load()
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_headerless_csv(
    spark: SparkSession, path: str, names: Sequence[str], long_cols: Sequence[str] = ()
) -> DataFrame:
    """Read comma-separated text without a header, inferring column types, and name the
    columns.  Blank lines give no row; quoted fields keep their spaces and doubled
    quotes; an empty field is NULL and ``NaN`` a floating-point NaN.  ``long_cols`` are
    widened to 64-bit when inference picked a 32-bit integer."""
    df = (
        spark.read.option("header", "false")
        .option("inferSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nanValue", "NaN")
        .csv(path)
    )
    df = df.toDF(*names)
    for c in long_cols:
        if not isinstance(df.schema[c].dataType, LongType):
            df = df.withColumn(c, F.col(c).cast("bigint"))
    return df


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type name, row count and column count.

    The schema comes from the plan; only the row count runs a job, as an aggregate.
    """
    spark = df.sparkSession
    fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    total = df.select(F.count(F.lit(1))).scalar()
    return cols.select(
        "position",
        "column_name",
        "data_type",
        total.alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
    )
