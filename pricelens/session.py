"""Spark session settings and shared work folders.

Every job in this package is a lazy DataFrame plan; the session settings
below are the ones the plans are tuned for: adaptive execution (runtime
re-planning, partition coalescing, skew-join splitting and size-checked
broadcast conversion), UTC session time and no web UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; cluster-specific sizes (executor memory,
# shuffle partitions for the target scale) are left to the deployment.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pricelens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach;
    the jobs write their durable outputs and lineage cuts below it. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    folder = tempfile.mkdtemp(prefix="pricelens-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
