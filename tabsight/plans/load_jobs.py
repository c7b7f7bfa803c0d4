"""Loading files into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabsight.session import scratch_path
from tabsight.sources.large_csv import read_csv


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file, or a folder of them, by many tasks, store its records as a table of their own and return that table."""
    target = scratch_path(spark, "loaded")
    read_csv(spark, path, schema).rows.write.parquet(target)
    return spark.read.parquet(target)
