"""Ordering operators: per-group top-k, dense positions, head and tail.

Top-k uses ``row_number() <= k``; Spark turns that filter into a partial
``WindowGroupLimit`` before the shuffle, so a very large group only ships its local
top-k rows from every map task.  Dense positions number a global sort without
funnelling rows through one task: each sorted partition numbers its own rows and a
small table of partition sizes gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpoint_root

SKETCH_ACCURACY = 100_000  # quantile sketches err by at most 1 in so many ranks

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sorted_prefix_sums(
    df: DataFrame, order_cols: Sequence[Column], weight: Column | None = None, name: str = "_before"
) -> DataFrame:
    """Add ``name``: the total ``weight`` (1 per row by default) of all rows that come
    before each row in the total order ``order_cols`` (in the order they are read, when
    there are none).

    ``order_cols`` must order rows uniquely.  The sort is range partitioned and numbered
    per partition; the sorted rows are checkpointed once so that the partition totals
    and the final pass see identical partitions.  Only one row per sort partition is
    ever gathered (the partition totals), never the rows themselves.
    """
    checkpoint_root(df.sparkSession)
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    weighted = df.withColumn("_w", w)
    numbered = (
        (weighted.sort(*order_cols) if order_cols else weighted)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    numbered = numbered.withColumn("_part", part)
    sizes = numbered.groupBy("_part").agg(F.sum("_w").alias("_n"))
    # One row per partition of the sort: small by construction, numbered in one task.
    offsets = sizes.select(
        F.col("_part").alias("_p"),
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    if weight is None:
        # Unit weights: the position inside a partition is the low bits of the row id.
        inside = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    else:
        within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum("_w").over(within), F.lit(0))
    return (
        numbered.join(F.broadcast(offsets), F.col("_part") == F.col("_p"))
        .withColumn(name, F.col("_offset") + inside)
        .drop("_mid", "_part", "_p", "_offset", "_w")
    )


def dense_position(df: DataFrame, order_cols: Sequence[Column], name: str = "row_idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the unique order ``order_cols``."""
    return sorted_prefix_sums(df, order_cols, None, name)


def head_rows(df: DataFrame, order_cols: Sequence[Column], n: int, name: str = "row_idx") -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order with positions 0..n-1 (a top-n)."""
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("bigint") - 1)


def tail_rows(
    df: DataFrame,
    order_cols: Sequence[Column],
    reverse_cols: Sequence[Column],
    n: int,
    name: str = "row_idx",
) -> DataFrame:
    """The last ``n`` rows with their positions in the whole table.

    ``reverse_cols`` is the reverse of ``order_cols``; the row count arrives as a scalar
    subquery, so no row leaves its task.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    bottom = df.orderBy(*reverse_cols).limit(n)
    return bottom.withColumn(
        name, total - F.row_number().over(Window.orderBy(*reverse_cols))
    )


def rows_at(df: DataFrame, key: str, positions: Sequence[int], name: str = "row_idx") -> DataFrame:
    """The rows at some 0-based positions in ascending order of the unique numeric column
    ``key``; positions beyond the end give no row, and rows without a key have no position.

    A quantile sketch bounds each position's key and one pass counts the smaller keys, so
    only the rows between the bounds are sorted.
    """
    keyed, wanted = df.where(F.col(key).isNotNull()), sorted(set(positions))
    count = keyed.count()
    wanted = [p for p in wanted if p < count]
    if not wanted:
        return df.limit(0).withColumn(name, F.lit(0).cast("bigint"))
    margin = 2 + 2 * count / SKETCH_ACCURACY
    around = [min(max((p + side) / count, 0.0), 1.0) for p in wanted for side in (-margin, margin)]
    found = keyed.select(F.percentile_approx(key, around, SKETCH_ACCURACY)).first()[0]
    # The sketch holds doubles: leave room for the rounding of large whole keys.
    room = [abs(k) >> 50 if isinstance(k, int) else 0 for k in found]
    lows = [k - r for k, r in zip(found[::2], room[::2])]
    highs = [k + r for k, r in zip(found[1::2], room[1::2])]
    smaller = keyed.agg(*(F.count_if(F.col(key) < low) for low in lows)).first()
    ranges = F.filter(
        F.array(*(
            F.when(F.col(key).between(low, high), F.struct(F.lit(p).alias("at"), F.lit(s).alias("before")))
            for p, low, high, s in zip(wanted, lows, highs, smaller))),
        lambda r: r.isNotNull())
    near = keyed.withColumn("_range", F.explode(ranges))
    place = F.col("_range.before") + F.row_number().over(Window.partitionBy("_range.at").orderBy(key)) - 1
    return near.withColumn(name, place.cast("bigint")).where(F.col(name) == F.col("_range.at")).drop("_range")
