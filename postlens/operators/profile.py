"""Column profiling: exact quantiles, describe, missing counts, value counts, transpose.

pandas-style semantics: NULL and NaN are both missing for floating-point columns and are
ignored by the statistics.  Exact quantiles interpolate linearly at position
``(n - 1) * p`` of the sorted values.  They are selected without sorting a column: a sketch
bounds each quantile, one pass counts the values between and outside the bounds, and only
the few distinct values inside them are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from postlens.operators.ranking import SKETCH_ACCURACY, dense_position


def present(c: Column, is_float: bool) -> Column:
    """The value, with NaN turned into NULL for floating-point columns."""
    return F.nanvl(c, F.lit(None).cast("double")) if is_float else c


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _value_at(r: Column) -> Column:
    """The value at sorted position ``r``, from runs of values ``[low, high]`` that take the
    positions ``[before, before + w)``; a longer run gives only its first and last value."""
    first, last = r == F.col("before"), r == F.col("before") + F.col("w") - 1
    inside = F.when(first | (F.col("low") == F.col("high")), F.col("low")).when(last, F.col("high")).otherwise(
        F.raise_error(F.lit("a quantile lies outside its bounds")).cast("double"))
    return F.min(F.when((F.col("before") <= r) & (r < F.col("before") + F.col("w")), inside))


def present_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form ``(column, v)`` of every present value of ``columns``, as doubles."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column"), present(F.col(c), _is_float(df, c)).cast("double").alias("v"))
            for c in columns
        ]
    )
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def _column_list(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # One row per requested column, so that columns without any value still appear.
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _ord int")


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """One row per column with ``q0, q1, ...``: exact linearly interpolated quantiles
    (NULL and NaN ignored; NULL when a column has no value).

    The sketch's rank error is at most ``1 / SKETCH_ACCURACY`` of all values, so that share
    of them at most lies between the bounds of a quantile.
    """
    values, margin = present_values(df, columns), 2 / SKETCH_ACCURACY
    around = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    # One row per requested column: its size is bounded by len(columns).
    bounds = values.groupBy("column").agg(F.percentile_approx("v", around, SKETCH_ACCURACY).alias("b"))
    v, inside, gap = F.col("v"), F.lit(False), F.lit(0)
    for i in range(len(probs)):
        inside = inside | v.between(F.col("b")[2 * i], F.col("b")[2 * i + 1])
        gap = gap + (v > F.col("b")[2 * i + 1]).cast("int")
    runs = values.join(F.broadcast(bounds), "column").groupBy(
        "column", F.when(inside, v).alias("_value"), F.when(~inside, gap).alias("_gap")
    ).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("w"))
    of_column = Window.partitionBy("column")
    earlier = of_column.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    rel = runs.withColumn("before", F.coalesce(F.sum("w").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("w").over(of_column))
    outs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        outs += [
            _value_at(F.floor(pos)).alias(f"_lo{i}"),
            _value_at(F.ceil(pos)).alias(f"_hi{i}"),
            F.first(pos - F.floor(pos)).alias(f"_f{i}"),
        ]
    picked = rel.groupBy("column").agg(*outs)
    return _column_list(df, columns).join(picked, "column", "left").select(
        "column",
        *[
            F.when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.col(f"_lo{i}")).otherwise(
                F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """One row with ``q0, q1, ...``: exact linearly interpolated quantiles of ``column``."""
    return column_quantiles(df, [column], probs).drop("column")


def column_moments(df: DataFrame, column: str) -> DataFrame:
    """One row: count, mean, sample std (NULL below 2 values), min and max."""
    return all_column_moments(df, [column]).drop("column")


def all_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: count, mean, sample std (NULL below 2 values), min, max."""
    moments = present_values(df, columns).groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return _column_list(df, columns).join(moments, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "max"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, std, min, p25, p50, p75, max (exact quartiles).

    One aggregation gives the moments of all columns, another selects their quartiles; both
    results have one row per column.
    """
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    return all_column_moments(df, columns).join(quartiles, "column").select(
        "column",
        "count",
        "mean",
        "std",
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column with the number of missing values (NULL, or NaN for floats)."""
    aggs = [
        F.count_if(present(F.col(f.name), _is_float(df, f.name)).isNull()).alias(f"m{i}")
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', m{i}" for i, f in enumerate(df.schema.fields))
    return counted.select(F.expr(f"stack({len(df.columns)}, {stack}) as (column, missing)"))


def value_counts(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first (ties by value), with its
    0-based place in that order.  The counted table has one row per distinct value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return dense_position(counts, [F.desc("count"), F.asc(column)], position).withColumn(
        position, F.col(position).cast("int")
    )


def double_text(c: Column) -> Column:
    """A double as text in a form that reads back as the same number; NaN gives NULL."""
    return F.nanvl(c, F.lit(None).cast("double")).cast("string")


def long_form(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """Swap rows and columns in long form: ``(id, column, value)`` with values as text."""
    cast = df.select(
        id_col,
        *[
            (double_text(F.col(c)) if _is_float(df, c) else F.col(c).cast("string")).alias(c)
            for c in columns
        ],
    )
    return cast.unpivot(id_col, list(columns), "column", "value")
