"""Learning on measurement vectors with Spark ML: k-means clustering and a classifier.

Both stay distributed: the only data that reaches the driver are the k centroids of
each refinement round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose feature columns are all present (neither NULL nor NaN)."""
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(ok)


def _nearest(features: Sequence[str], centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid by squared Euclidean distance (first on ties)."""
    dists = [
        sum((F.col(c) - F.lit(float(m[i]))) ** 2 for i, c in enumerate(features)) for m in centroids
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        best = F.when(dists[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def _distance(features: Sequence[str], centroids: list[list[float]]) -> Column:
    """Squared Euclidean distance to the nearest centroid."""
    dists = [sum((F.col(c) - F.lit(float(m[i]))) ** 2 for i, c in enumerate(features)) for m in centroids]
    return F.least(*dists) if len(dists) > 1 else dists[0]


def kmeans_converged(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int = 3,
    seed: int = 7,
    max_rounds: int = 1000,
    tolerance: float = 1e-9,
    start: list[list[float]] | None = None,
) -> DataFrame:
    """Cluster complete rows into ``k`` groups and return a converged state.

    Spark ML's k-means (k-means|| start) gives the first centroids; Lloyd rounds then
    run as DataFrame passes until no centroid moves by more than ``tolerance``; ``start``
    gives other first centroids.  An unfinished state raises an error.  Output: ``id_col``, ``cluster`` and the
    cluster's centroid as ``c_<feature>``.
    """
    points = complete_rows(df, features).select(id_col, *[F.col(c).cast("double").alias(c) for c in features])
    # Every round scans the points: keep them cached (memory, then local disk) meanwhile.
    # A lost cached block is recomputed from the source.
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centroids = start
        if centroids is None:
            assembled = VectorAssembler(inputCols=list(features), outputCol="_vec").transform(cached)
            model = KMeans(k=k, seed=seed, featuresCol="_vec", maxIter=50, tol=0.0).fit(assembled)
            centroids = [list(map(float, c)) for c in model.clusterCenters()]
        for _ in range(max_rounds):
            before = centroids
            labelled = cached.withColumn("cluster", _nearest(features, centroids))
            means = labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in features]).collect()
            by_cluster = {r["cluster"]: [r[c] for c in features] for r in means}
            centroids = [by_cluster[j] for j in sorted(by_cluster)]
            if len(centroids) < k:
                # An emptied cluster starts again from the point farthest from all centroids.
                far = cached.withColumn("_d", _distance(features, centroids)).where("_d > 0").orderBy(F.desc("_d"), id_col)
                centroids += [[row[c] for c in features] for row in far.limit(1).collect()]
            if len(centroids) == len(before) and all(
                    abs(x - y) <= tolerance for a, b in zip(centroids, before) for x, y in zip(a, b)):
                break
        else:
            raise RuntimeError(f"centroids still move after {max_rounds} rounds")
    finally:
        cached.unpersist()
    labelled = points.withColumn("cluster", _nearest(features, centroids).cast("int"))
    centre_cols = [
        F.element_at(F.array(*[F.lit(m[i]) for m in centroids]), F.col("cluster") + 1).alias(f"c_{c}")
        for i, c in enumerate(features)
    ]
    return labelled.select(id_col, "cluster", *centre_cols)


def hold_out_flag(id_col: str, seed: int, share: float) -> Column:
    """Repeatable pseudo-random hold-out choice per row, independent of partitioning."""
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(share * 10_000))


def train_and_label(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: Column,
    seed: int = 11,
    held_out_share: float = 0.2,
) -> DataFrame:
    """Learn a multinomial logistic regression on labelled complete rows, holding out a
    repeatable share, and predict every complete row.

    Output: ``id_col``, ``held_out`` (False for unlabelled rows) and ``predicted``.
    """
    rows = complete_rows(df, features).select(
        id_col, *[F.col(c).cast("double").alias(c) for c in features], label.alias("_label")
    )
    rows = rows.withColumn("held_out", F.col("_label").isNotNull() & hold_out_flag(id_col, seed, held_out_share))
    train = rows.where(F.col("_label").isNotNull() & ~F.col("held_out"))
    indexer = StringIndexer(inputCol="_label", outputCol="_y").fit(train)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=200, regParam=0.0, family="multinomial")
    model = lr.fit(assembler.transform(indexer.transform(train)))
    scored = model.transform(assembler.transform(rows))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return back.transform(scored).select(id_col, "held_out", "predicted")
