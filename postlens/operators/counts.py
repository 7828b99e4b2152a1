"""Count bookkeeping: expand counts into numbered documents, changelogs of running sums.

A keyless sink that receives a word's count every time it grows ends up with one
document per value 1..n.  ``expand_count_range`` reproduces that from ``(old, new]``
ranges; very large ranges are first split into fixed-size chunks that are spread over
tasks, so a hot word never makes one task generate all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers generated per task-level chunk of a count range.
RANGE_CHUNK = 1_000_000


def expand_count_range(
    df: DataFrame, keys: list[str], old: Column, new: Column, name: str = "number"
) -> DataFrame:
    """One row per ``keys`` and every integer in ``(old, new]``."""
    ranged = df.select(*keys, old.cast("bigint").alias("_old"), new.cast("bigint").alias("_new")).where(
        F.col("_new") > F.col("_old")
    )
    chunks = ranged.select(
        *keys,
        "_old",
        "_new",
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_new") - F.col("_old") - 1) / RANGE_CHUNK))
        ).alias("_chunk"),
    )
    lo = F.col("_old") + F.col("_chunk") * RANGE_CHUNK + 1
    hi = F.least(F.col("_new"), F.col("_old") + (F.col("_chunk") + 1) * RANGE_CHUNK)
    spread = chunks.repartition(*keys, "_chunk")
    return spread.select(*keys, F.explode(F.sequence(lo, hi)).alias(name))


def running_sum_changelog(
    df: DataFrame,
    key: str,
    value: str,
    order_cols: list[str],
    id_col: str,
    chunk: Column,
    sum_name: str = "data_sum",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Changelog of a per-key running sum taken one row at a time in ``order_cols``.

    A key's first row emits ``+I`` with its value, every later row ``-U`` with the
    previous sum and ``+U`` with the new one; each output row carries ``id_col``.

    ``chunk`` must grow with ``order_cols`` (for example the hour of a timestamp).  Rows
    are summed per (key, chunk) first; a key's chunk offsets come from that small table,
    so a hot key is split over as many tasks as it has chunks.

    ``earlier`` continues from totals ``(key, total, rows)`` of rows taken before.
    """
    rows = df.select(key, value, id_col, *order_cols, chunk.alias("_chunk"))
    totals = rows.groupBy(key, "_chunk").agg(F.sum(value).alias("_total"), F.count(F.lit(1)).alias("_rows"))
    if earlier is not None:  # as a chunk before all others: NULL sorts first
        totals = totals.unionByName(earlier.select(
            key, F.lit(None).cast(totals.schema["_chunk"].dataType).alias("_chunk"),
            F.col("total").alias("_total"), F.col("rows").alias("_rows")))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key,
        "_chunk",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    within = Window.partitionBy(key, "_chunk").orderBy(*order_cols, id_col)
    numbered = rows.join(offsets, [key, "_chunk"]).select(
        key,
        id_col,
        (F.col("_sum_before") + F.sum(value).over(within)).cast("bigint").alias("_new"),
        (F.col("_rows_before") + F.row_number().over(within)).alias("_seq"),
        F.col(value).cast("bigint").alias("_v"),
    )
    def change(op: str, total: Column) -> Column:
        return F.struct(F.col(id_col).alias(id_col), F.lit(op).alias("op"), F.col(key).alias(key), total.alias(sum_name))

    # One pass: a key's first row gives +I, every later row -U (previous sum) and +U.
    changes = F.when(F.col("_seq") == 1, F.array(change("+I", F.col("_new")))).otherwise(
        F.array(change("-U", F.col("_new") - F.col("_v")), change("+U", F.col("_new")))
    )
    return numbered.select(F.inline(changes))
