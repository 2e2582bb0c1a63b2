"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_SUBDIR = "skipwise-store"


def use_utc(spark: SparkSession) -> None:
    """All day, hour and calendar boundaries in this library are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, model files and streaming checkpoints live below it, so
    every executor can read them and they survive the loss of any machine.
    Only a local-mode session without the setting gets a scratch folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a fresh scratch folder; a cluster may not.
        scratch = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(scratch)
        return scratch
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, object store or a mount every executor sees)"
    )


def store_root(spark: SparkSession) -> str:
    """Root of the feature store tables written by the jobs."""
    return f"{shared_dir(spark)}/{STORE_SUBDIR}"


def scale_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings for large clusters, to pass to ``SparkSession.builder.config``.

    Adaptive execution re-plans joins from measured sizes (broadcasting a side
    only when it is measured small), splits skewed join partitions, and
    coalesces small shuffle partitions; streaming state lives in RocksDB rather
    than on the JVM heap.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
