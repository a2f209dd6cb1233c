"""Session settings and small execution helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job session should carry. AQE re-plans joins at run time, coalesces
# small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}

# Removes a query's shuffle files when it ends, rather than at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# How much of a table one task reads where a row costs much work. With Spark's usual 128 MB a few
# tasks would take minutes each, and most cores would wait for the last ones.
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SMALL_SCAN = "8m"

# Largest method, in bytes of code, that a query may generate for a stage. The JVM never compiles methods
# above 8,000 bytes, so steps that would need one run faster apart than fused together.
METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD = "8000"

# Largest row count of a table that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to a session (only runtime-mutable ones)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def row_bound(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when a count proves that `df` has at most `max_rows` rows.

    The count is a job of its own, so it is run on cheap listing-level tables (one row
    per archive member); any table derived from them with at most one row per member
    shares the bound.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast `df` when its size was proven small, else leave a shuffle join.

    Beyond the bound the join shuffles on its keys and AQE's skew-join handling splits
    a hot key (one huge log file) across tasks.
    """
    return F.broadcast(df) if small else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer partitions than the cluster has cores.

    Large inputs are split by the reader and pass through untouched; only a small
    input stored as one unsplittable row group pays a round-robin shuffle, so the
    row-wise parsing after it still runs on every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with another session setting, then put the former one back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def task_count(df: DataFrame, rows: int) -> int:
    """How many tasks `df` needs so that each holds about `rows` rows, and every core has one."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    A session without the setting is only accepted in local mode, where a fresh
    temporary folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="linescope-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once under `spark.checkpoint.dir` and return it read back.

    Later steps read the written rows, so a lost executor repeats only its own tasks and
    no step computes the rows a second time, possibly in another order. The shuffle files
    behind the rows are of no more use then, and Spark removes them at once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a `file:` scheme so local paths can be used with the standard library."""
    return path[5:] if path.startswith("file:") else path

