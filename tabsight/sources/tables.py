"""Reading business tables stored as Parquet under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared row order of the business tables: the leading sort keys; every
# other column follows in table order (ascending, nulls first).
ROW_ORDER = {
    "retail_orders": ["loaded_at", "order_id"],
    "account_snapshots": ["snapshot_date", "customer_id"],
}

PROFILED_TABLES = ["retail_orders", "account_snapshots"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores.

    A table stored as one file with one row group is scanned by a single
    task, which would also run every per-row expression fused into the scan
    stage.  When the scan yields fewer splits than the cluster's default
    parallelism, rows are dealt round-robin over that many partitions; large
    tables (already split into many scan tasks) are returned unchanged.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return df
    if splits < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(base_dir, name)))
