"""Spark session settings and the shared working folder of jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the reports at scale: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and switches joins at run time; streaming
# state (which holds every distinct trip row, since late rows of any age are accepted)
# lives in RocksDB rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tripwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    The folder comes from ``spark.checkpoint.dir`` (or one set on the context).  A
    local-mode session without one gets a fresh temporary folder; on a cluster a
    missing setting is an error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    wanted = spark.conf.get("spark.checkpoint.dir", None)
    if not wanted:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running jobs "
                "that write tables or checkpoints")
        wanted = tempfile.mkdtemp(prefix="tripwise-checkpoints-")
    sc.setCheckpointDir(wanted)
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tripwise/{name}-{uuid.uuid4().hex}"
