"""Exploration jobs over the flower ``measurements`` table.

Table order is ``sample_id`` ascending; positional jobs number rows in that order
without funnelling the table through one task.  NULL and NaN are both missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import udfs
from postlens.operators import ranking
from postlens.operators.ml import kmeans_converged, train_and_label
from postlens.operators.profile import (
    column_moments,
    describe,
    exact_quantiles,
    long_form,
    missing_counts as missing_counts_of,
    present,
    value_counts,
)
from postlens.session import maybe_broadcast
from postlens.sources.tables import read_headerless_csv, read_table

MEASURES = ("long_sepalo", "ancho_sepalo", "long_petalo", "ancho_petalo")
DATA_COLUMNS = (*MEASURES, "clase")
ALL_COLUMNS = ("sample_id", *DATA_COLUMNS)

# DuckDB SQL stating the same results over the ``measurements`` table, used by the tests.
SCAN_CSV_SQL = """
SELECT sample_id, long_sepalo, ancho_sepalo, long_petalo, ancho_petalo, clase FROM measurements
"""

FILTER_GREATER_SQL = """
SELECT sample_id, long_sepalo, ancho_sepalo, long_petalo, ancho_petalo, clase
FROM measurements WHERE long_sepalo > 5 AND NOT isnan(long_sepalo)
"""

LENGTH_DIFFERENCE_SQL = """
SELECT sample_id,
       CASE WHEN isnan(long_sepalo) OR isnan(long_petalo) THEN NULL
            ELSE long_sepalo - long_petalo END AS diff
FROM measurements
"""

NEGATE_COLUMN_SQL = """
SELECT sample_id, CASE WHEN isnan(ancho_sepalo) THEN NULL ELSE -ancho_sepalo END AS neg_ancho_sepalo
FROM measurements
"""

MISSING_COUNTS_SQL = """
SELECT 'sample_id' AS "column", COUNT(*) FILTER (WHERE sample_id IS NULL) AS missing FROM measurements
UNION ALL SELECT 'long_sepalo', COUNT(*) FILTER (WHERE long_sepalo IS NULL OR isnan(long_sepalo)) FROM measurements
UNION ALL SELECT 'ancho_sepalo', COUNT(*) FILTER (WHERE ancho_sepalo IS NULL OR isnan(ancho_sepalo)) FROM measurements
UNION ALL SELECT 'long_petalo', COUNT(*) FILTER (WHERE long_petalo IS NULL OR isnan(long_petalo)) FROM measurements
UNION ALL SELECT 'ancho_petalo', COUNT(*) FILTER (WHERE ancho_petalo IS NULL OR isnan(ancho_petalo)) FROM measurements
UNION ALL SELECT 'clase', COUNT(*) FILTER (WHERE clase IS NULL) FROM measurements
"""

CLASS_VALUE_COUNTS_SQL = """
SELECT clase, count, CAST(row_number() OVER (ORDER BY count DESC, clase) - 1 AS INTEGER) AS position
FROM (SELECT clase, COUNT(*) AS count FROM measurements WHERE clase IS NOT NULL GROUP BY clase)
"""

DUPLICATE_MEASUREMENTS_SQL = """
SELECT long_sepalo, ancho_sepalo, long_petalo, ancho_petalo, COUNT(*) AS samples,
       COUNT(DISTINCT clase) AS classes, MIN(sample_id) AS first_sample_id
FROM measurements
WHERE long_sepalo IS NOT NULL AND NOT isnan(long_sepalo) AND ancho_sepalo IS NOT NULL AND NOT isnan(ancho_sepalo)
  AND long_petalo IS NOT NULL AND NOT isnan(long_petalo) AND ancho_petalo IS NOT NULL AND NOT isnan(ancho_petalo)
GROUP BY long_sepalo, ancho_sepalo, long_petalo, ancho_petalo HAVING COUNT(*) >= 2
"""

ROW_INDEX_SQL = """
SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS row_idx FROM measurements
"""

SORT_ROWS_SQL = """
SELECT sample_id, ancho_sepalo,
       row_number() OVER (ORDER BY CASE WHEN isnan(ancho_sepalo) THEN NULL ELSE ancho_sepalo END
                          DESC NULLS LAST, sample_id) - 1 AS position
FROM measurements
"""

HEAD_ROWS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sample_id) - 1 AS row_idx, sample_id, long_sepalo, ancho_sepalo,
         long_petalo, ancho_petalo, clase FROM measurements) WHERE row_idx < 5
"""

TAIL_ROWS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sample_id) - 1 AS row_idx, sample_id, long_sepalo, ancho_sepalo,
         long_petalo, ancho_petalo, clase FROM measurements)
WHERE row_idx >= (SELECT COUNT(*) FROM measurements) - 3
"""

TAKE_POSITIONS_SQL = """
SELECT row_idx, long_sepalo, long_petalo FROM (
  SELECT row_number() OVER (ORDER BY sample_id) - 1 AS row_idx, long_sepalo, long_petalo FROM measurements)
WHERE row_idx IN (4, 10)
"""


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


def read_measurements_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless measurements CSV file, types inferred, columns named."""
    return read_headerless_csv(spark, path, ALL_COLUMNS, long_cols=["sample_id"])


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each measurement column."""
    return describe(_measurements(spark, tables_dir), MEASURES)


def class_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class label (exact text), most frequent first, with 0-based position."""
    return value_counts(_measurements(spark, tables_dir), "clase").select("clase", "count", "position")


def column_mean(spark: SparkSession, tables_dir: str, column: str = "long_petalo") -> DataFrame:
    """Mean of one measurement column, missing values ignored."""
    return column_moments(_measurements(spark, tables_dir), column).select("mean")


def column_median(spark: SparkSession, tables_dir: str, column: str = "long_petalo") -> DataFrame:
    """Exact median of one measurement column, missing values ignored."""
    return exact_quantiles(_measurements(spark, tables_dir), column, [0.5]).select(F.col("q0").alias("median"))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN for measurements) per column."""
    return missing_counts_of(_measurements(spark, tables_dir).select(*ALL_COLUMNS))


def _class_means(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("clase").isNotNull())
        .groupBy("clase")
        .agg(F.avg(present(F.col("ancho_petalo"), True)).alias("media_ancho_petalo"))
    )


def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean petal width per class (exact label text; NULL class dropped)."""
    return _class_means(_measurements(spark, tables_dir))


def join_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with a class, joined with its class's mean petal width.

    The class table has one row per distinct label and is broadcast after a check of its
    size, so the rows of a frequent class stay where they are.
    """
    df = _measurements(spark, tables_dir)
    return df.join(maybe_broadcast(_class_means(df)), "clase", "inner").select(*ALL_COLUMNS, "media_ancho_petalo")


def class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and measurement column: count, mean, std, min and max."""
    df = _measurements(spark, tables_dir).where(F.col("clase").isNotNull())
    aggs = []
    for c in MEASURES:
        v = present(F.col(c), True)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.when(F.count(v) >= 2, F.stddev_samp(v)).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.groupBy("clase").agg(*aggs)
    stats = ("count", "mean", "std", "min", "max")
    stack = ", ".join(
        f"'{c}', " + ", ".join(f"`{c}__{s}`" for s in stats) for c in MEASURES
    )
    return wide.select(
        "clase",
        F.expr(f"stack({len(MEASURES)}, {stack}) as (column, count, mean, std, min, max)"),
    )


def duplicate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more complete rows sharing all four measurements."""
    df = _measurements(spark, tables_dir)
    complete = df
    for c in MEASURES:
        complete = complete.where(F.col(c).isNotNull() & ~F.isnan(c))
    groups = complete.groupBy(*MEASURES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("clase").alias("classes"),
        F.min("sample_id").alias("first_sample_id"),
    )
    return groups.where(F.col("samples") >= 2)


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based position of every row in sample_id order."""
    df = _measurements(spark, tables_dir).select("sample_id")
    return ranking.dense_position(df, [F.asc("sample_id")]).select("sample_id", "row_idx")


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by sepal width, largest first, missing last, ties by sample_id."""
    df = _measurements(spark, tables_dir).select("sample_id", "ancho_sepalo")
    width = present(F.col("ancho_sepalo"), True)
    return ranking.dense_position(
        df, [width.desc_nulls_last(), F.asc("sample_id")], "position"
    ).select("sample_id", "ancho_sepalo", "position")


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in sample_id order with row_idx 0..n-1."""
    df = _measurements(spark, tables_dir)
    return ranking.head_rows(df, [F.asc("sample_id")], n).select("row_idx", *ALL_COLUMNS)


def tail_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The last ``n`` rows in sample_id order with their positions in the whole table."""
    df = _measurements(spark, tables_dir)
    return ranking.tail_rows(df, [F.asc("sample_id")], [F.desc("sample_id")], n).select(
        "row_idx", *ALL_COLUMNS
    )


def take_positions(
    spark: SparkSession, tables_dir: str, rows: tuple[int, ...] = (4, 10), columns: tuple[int, ...] = (0, 2)
) -> DataFrame:
    """Rows and data columns picked by 0-based position (rows in sample_id order)."""
    df = _measurements(spark, tables_dir)
    picked = [DATA_COLUMNS[i] for i in columns]
    return ranking.rows_at(df.select("sample_id", *picked), "sample_id", rows).select("row_idx", *picked)


def filter_greater(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Rows with sepal length strictly above ``threshold`` (NULL and NaN never pass)."""
    df = _measurements(spark, tables_dir)
    return df.where((F.col("long_sepalo") > F.lit(float(threshold))) & ~F.isnan("long_sepalo")).select(*ALL_COLUMNS)


def length_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sepal length minus petal length per row; NULL when either is missing."""
    df = _measurements(spark, tables_dir)
    diff = present(F.col("long_sepalo"), True) - present(F.col("long_petalo"), True)
    return df.select("sample_id", diff.alias("diff"))


def negate_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise negation of sepal width; missing values give NULL."""
    df = _measurements(spark, tables_dir)
    return df.select("sample_id", (-present(F.col("ancho_sepalo"), True)).alias("neg_ancho_sepalo"))


def udf_negate_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``negate_column`` through a pandas Series function instead of a native expression."""
    df = _measurements(spark, tables_dir)
    return df.select("sample_id", udfs.negate_column(F.col("ancho_sepalo")).alias("neg_ancho_sepalo"))


def transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns swapped in long form: (sample_id, column, value as text)."""
    return long_form(_measurements(spark, tables_dir), "sample_id", DATA_COLUMNS)


def measurement_kmeans(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Three clusters of complete measurement rows, refined until converged."""
    return kmeans_converged(_measurements(spark, tables_dir), "sample_id", MEASURES, k=3, seed=seed)


def species_classifier(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """Predict the normalised class of every complete row; 20% of labelled rows held out."""
    label = F.lower(F.regexp_replace(F.col("clase"), r"^\s+|\s+$", ""))
    return train_and_label(_measurements(spark, tables_dir), "sample_id", MEASURES, label, seed=seed)
