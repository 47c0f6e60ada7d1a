"""Session settings and shared storage locations."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings for a batch analytics session.  Adaptive execution re-plans at run
# time: it coalesces small shuffle partitions, splits skewed join partitions
# and turns sort-merge joins into broadcast joins once a side is known small.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized at run time towards this target, so one
    # setting serves a small daily refresh and a full-history rebuild.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streaming progress.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only when neither is set is a folder under the warehouse used, and it is
    then registered as the context's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


@contextmanager
def unsorted_partitions(spark: SparkSession, at_once: int = 32) -> Iterator[None]:
    """Let partitioned writes started within it keep one open file per partition instead of sorting all rows of a task.

    A task that meets more than ``at_once`` partitions sorts its remaining rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(at_once))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows over at least as many tasks as can run at once, those with equal ``keys`` together.

    For rows that each give many more or take much memory: by their size alone, Spark would put them into a few tasks.
    """
    spark = rows.sparkSession
    return rows.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
