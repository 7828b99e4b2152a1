"""Approximate nearest neighbours with a permutation index.

Pivots are a few hundred of the vectors.  Every vector is represented by the order of its
nearest pivots and posted in the lists of the first few.  A query reads the lists of its
own nearest pivots, ranks what it finds by how far the two orders are apart (Spearman's
footrule), and compares only the best ranked vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import stored

TOGETHER = 64  # queries that are ranked at once


class Index(NamedTuple):
    """Search settings; more lists, or a larger share, raise recall and cost."""

    pivots: int = 256  # lists of the index
    order: int = 64  # nearest pivots whose order represents a vector
    posted: int = 4  # lists that hold a vector
    probed: int = 64  # lists that a query reads
    share: float = 0.12  # best ranked share of all vectors that a query is compared with
    sample: int = 2048  # vectors that show which footrule that share has
    list_rows: int = 20_000  # a longer list, or more queries for one, is split into blocks


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the most frequent length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("embedding") == (length.n if length else 0))


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors of the sample, each the farthest from those before it, so that a
    crowd of similar vectors gives few pivots."""
    chosen, apart = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, order: int) -> np.ndarray:
    """For each vector its ``order`` nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :order].astype(np.int16)


def footrule(queries: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """How far each pivot order is from each query's, a row per query: the sum of the pivots'
    shifts, a pivot missing from an order counting as placed behind its end.

    All queries are added up together, one place of the orders after the other."""
    end = queries.shape[1]
    places = np.full((pivots, len(queries)), end, np.int32)
    np.put_along_axis(places, queries.T, np.arange(end)[:, None], axis=0)
    # As if no order held a pivot of the query's; each one found takes its share back.
    apart = np.full((len(orders), len(queries)), end * (end + 1) // 2, np.int32)
    for place, pivot in enumerate(orders.T):
        apart += (np.abs(places - place) - (end - places))[pivot]
    return np.ascontiguousarray(apart.T)


def _matrix(vectors: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """Equal-length binary values as the rows of a matrix."""
    values = vectors.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _post(vectors: DataFrame, pivots: np.ndarray, index: Index, lists: int, cutoffs: np.ndarray | None) -> DataFrame:
    """A row for each vector and each of its first ``lists`` lists; for queries also the
    footrule at which their best ranked share ends."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.array(batch.column("embedding").to_pylist(), np.float64)
            orders = nearest_pivots(rows, pivots, index.order)
            n = min(lists, orders.shape[1])
            cutoff = np.zeros(len(rows), np.int64)
            if cutoffs is not None:
                least = min(len(cutoffs), max(50, int(index.share * len(cutoffs)))) - 1
                cutoff = np.concatenate([
                    np.partition(footrule(orders[i:i + TOGETHER], cutoffs, len(pivots)), least)[:, least]
                    for i in range(0, len(orders), TOGETHER)])
            repeated = lambda values: pa.array([v.tobytes() for v in values for _ in range(n)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(orders[:, :n].ravel().astype(np.int32)),
                 pa.array(np.repeat(batch.column("vec_id").to_numpy(), n)), repeated(orders), repeated(rows),
                 pa.array(np.repeat(cutoff, n), pa.int64())], ["pivot", "vec_id", "order", "vector", "cutoff"])

    return vectors.mapInArrow(post, "pivot int, vec_id bigint, order binary, vector binary, cutoff bigint")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, index: Index = Index()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the ``k`` nearest
    rows of ``vectors`` found, other than itself, by Euclidean distance in double
    precision; ties go to the smaller vec_id.

    Vectors that are NULL or zero, or hold NULL or non-finite components, take no part,
    nor do those of another length than most.  Rows repeating a vec_id count once.  Of equal
    vectors only the first ``k + 1`` ids can be in a result, and only they are posted.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    usable = _usable(vectors)
    distinct = stored(
        usable.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1), "vectors")
    picked = distinct.where("copy = 1").orderBy(F.xxhash64("embedding"), "vec_id").limit(index.sample).collect()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not picked:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = np.array([row.embedding for row in picked], np.float64)
    pivots = spread_out(sample, index.pivots)
    sample_orders = nearest_pivots(sample, pivots, index.order)
    asked = _usable(queries).where(F.size("embedding") == sample.shape[1]).dropDuplicates(["vec_id"])
    posted = stored(_post(distinct, pivots, index, index.posted, None), "posted")
    probes = stored(_post(asked, pivots, index, index.probed, sample_orders), "probes")
    blocks = lambda rows, name: rows.groupBy("pivot").agg(F.ceil(F.count("*") / index.list_rows).alias(name))
    grid = lambda: F.broadcast(blocks(posted, "list_blocks").join(blocks(probes, "query_blocks"), "pivot"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    left = posted.join(grid(), "pivot").withColumn("a", block("list_blocks")).withColumn("b", every("query_blocks"))
    right = probes.join(grid(), "pivot").withColumn("b", block("query_blocks")).withColumn("a", every("list_blocks"))

    def search(entries: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if entries.num_rows and asking.num_rows:
            ids, orders = entries["vec_id"].to_numpy(), _matrix(entries["order"], np.int16)
            rows, asked_orders = _matrix(entries["vector"], np.float64), _matrix(asking["order"], np.int16)
            ranked = (apart for i in range(0, len(asked_orders), TOGETHER)
                      for apart in footrule(asked_orders[i:i + TOGETHER], orders, len(pivots)))
            for query, apart, vector, cutoff in zip(
                    asking["vec_id"].to_pylist(), ranked,
                    _matrix(asking["vector"], np.float64), asking["cutoff"].to_pylist()):
                apart[ids == query] = np.iinfo(np.int32).max
                best = np.partition(apart, min(k, len(apart)) - 1)[min(k, len(apart)) - 1]
                near = np.flatnonzero((apart <= max(cutoff, best)) & (ids != query))
                distance = np.sqrt(((rows[near] - vector) ** 2).sum(axis=1))
                first = np.lexsort((ids[near], distance))[:k]
                found += zip([query] * len(first), ids[near[first]].tolist(), distance[first].tolist())
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    keys = ["pivot", "a", "b"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
