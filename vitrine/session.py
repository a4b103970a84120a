"""Session settings and the shared work folder.

Spark's defaults for adaptive execution already re-plan joins and coalesce
partitions at runtime; :func:`tune` only makes those choices explicit for the
jobs of this library. Lineage cuts go to the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: broadcast a join side only once its measured size is
    # known to be small, split skewed shuffle partitions, coalesce tiny ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Decimal overflow and malformed timestamps raise instead of becoming NULL.
    "spark.sql.ansi.enabled": "true",
    # Streaming state belongs on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session that has not set them."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and scratch tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). When neither is set, falls back to a folder under the SQL
    warehouse and registers it as the checkpoint directory. On a cluster that
    must be shared storage, so a warehouse on a local path raises ValueError.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and (":" not in warehouse or warehouse.startswith("file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{warehouse.rstrip('/')}/_vitrine_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_deleted_early(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as the query ends.

    Otherwise they stay until the garbage collector meets them, so the disk has to
    hold those of many queries at once. For steps that read no result twice.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
