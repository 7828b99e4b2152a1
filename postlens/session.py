"""Session-level helpers: shared work folders, size-checked broadcasts and bounded batches."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have before it is broadcast to every task.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000
# Size at which a batch of rows for Python is full.
PYTHON_BATCH_BYTES = 4_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.  Only a
    local session without the setting gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="postlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder of this name exists on the cluster's storage."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder, False for a file on the cluster's storage."""
    files, hadoop_path = _file_system(spark, path)
    return files.getFileStatus(hadoop_path).isDirectory()


def create_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, with those above it, where there is none."""
    files, hadoop_path = _file_system(spark, path)
    files.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name, in one step where the storage can rename."""
    files, hadoop_path = _file_system(spark, source)
    if not files.rename(hadoop_path, _file_system(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be at most ``limit``.

    Larger sides are returned unchanged and the planner falls back to a shuffle join.
    """
    if row_count_at_most(df, limit):
        return F.broadcast(df)
    return df


def bound_python_batches(spark: SparkSession) -> None:
    """From now on this session sends rows to Python in batches of ``PYTHON_BATCH_BYTES``.

    Spark's own limit of 64 MB lets thousands of whole texts into a batch, which the executor
    and each of its Python workers then hold several times over.  A limit that the session
    has set itself stays.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(PYTHON_BATCH_BYTES))


def spread_for_row_work(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has task slots, before
    CPU-heavy per-row work such as text cleaning.

    A scan that already yields that many partitions is returned unchanged, so large
    inputs get no extra shuffle; a few large files or row groups (which a scan cannot
    split) are redistributed round-robin so that every core gets a share.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
