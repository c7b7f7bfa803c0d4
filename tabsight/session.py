"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for timestamp text, adaptive
# execution for runtime re-planning of shuffles and skewed joins.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}

#: Small results that are computed side by side.
RESULTS_AT_ONCE = 4


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "tabsight") -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when the session has
    none (local runs and tests) a fresh private folder is created and set.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tabsight-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Reliable checkpoints survive the loss of executors, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df, name: str = "staged"):
    """``df`` written once as Parquet under the shared folder and read back.

    For large tables that several later passes read: each reads only the
    columns it needs, and none computes ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{os.getpid()}-{os.urandom(6).hex()}")


def union_materialized(frames):
    """Union of small results, each materialised first.

    Composite jobs combine many small per-family results; materialising each
    one keeps every job's plan (and the task binaries shipped with it) small.
    A few are computed side by side, so that the last tasks of one leave no
    cores idle.
    """
    with ThreadPoolExecutor(RESULTS_AT_ONCE) as pool:
        return reduce(lambda out, m: out.unionByName(m), pool.map(cut_lineage, frames))
