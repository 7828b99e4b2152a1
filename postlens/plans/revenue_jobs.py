"""Revenue jobs over ``revenue_entries`` (name, country, revenue).

Values compare exactly as recorded: ``'France'`` and ``' FRANCE'`` are other countries
than ``'FRANCE'``.  Sums are 64-bit and NULL revenue is ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.ranking import top_k_per_group
from postlens.sources.tables import read_table

# Ship the row mapper by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# DuckDB SQL stating the same results, used by the tests.
REVENUE_BY_CUSTOMER_SQL = """
SELECT name, CAST(SUM(revenue) AS BIGINT) AS rev_sum
FROM revenue_entries WHERE country = 'FRANCE' GROUP BY name
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS entries, CAST(SUM(revenue) AS BIGINT) AS rev_sum,
       COUNT(*) FILTER (WHERE revenue < 0) AS refunds
FROM revenue_entries GROUP BY country
"""

REVENUE_TOP_CUSTOMERS_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, name, rev_sum FROM (
  SELECT country, name, rev_sum,
         row_number() OVER (PARTITION BY country ORDER BY rev_sum DESC, name ASC) AS rank
  FROM (SELECT country, name, CAST(SUM(revenue) AS BIGINT) AS rev_sum FROM revenue_entries
        WHERE country IS NOT NULL AND name IS NOT NULL GROUP BY country, name
        HAVING COUNT(revenue) > 0) s
) r WHERE rank <= 3
"""

REVENUE_VECTORIZED_MAP_SQL = """
SELECT name, CAST(revenue * 10 AS BIGINT) AS revenue FROM revenue_entries
"""


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "revenue_entries")


def revenue_per_name(entries: DataFrame, country: str) -> DataFrame:
    """Revenue per name within one country (exact match); NULL name is one group."""
    return (
        entries.select("name", "country", "revenue")
        .where(F.col("country") == F.lit(country))
        .groupBy("name")
        .agg(F.sum("revenue").cast("bigint").alias("rev_sum"))
    )


def revenue_by_customer(spark: SparkSession, tables_dir: str, country: str = "FRANCE") -> DataFrame:
    """Revenue per person within one country."""
    return revenue_per_name(_entries(spark, tables_dir), country)


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, revenue total and refund count per country as recorded."""
    return _entries(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("revenue").cast("bigint").alias("rev_sum"),
        F.count_if(F.col("revenue") < 0).alias("refunds"),
    )


def revenue_top_customers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` people with the highest revenue in each country (ties by name)."""
    entries = _entries(spark, tables_dir).where(F.col("country").isNotNull() & F.col("name").isNotNull())
    sums = (
        entries.groupBy("country", "name")
        .agg(F.sum("revenue").cast("bigint").alias("rev_sum"))
        .where(F.col("rev_sum").isNotNull())
    )
    ranked = top_k_per_group(sums, ["country"], [F.desc("rev_sum"), F.asc("name")], k)
    return ranked.select("country", F.col("rank").cast("int"), "name", "rev_sum")


def _times_ten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        revenue = pc.multiply_checked(b.column("revenue"), pa.scalar(10, pa.int64()))
        yield pa.RecordBatch.from_arrays([b.column("name"), revenue], ["name", "revenue"])


def map_rows_in_batches(entries: DataFrame) -> DataFrame:
    """Whole rows mapped in Arrow batches to a new shape: name and revenue times ten."""
    return entries.select("name", "revenue").mapInArrow(_times_ten, "name string, revenue bigint")


def revenue_vectorized_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name with revenue times ten, computed by a vectorized row mapper over Arrow batches."""
    return map_rows_in_batches(_entries(spark, tables_dir))
