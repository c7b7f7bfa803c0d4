"""Approximate-mode profile jobs for very large or high-cardinality tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.operators import approx as A
from tabsight.operators.cells import union_all
from tabsight.plans.insight_jobs import MAIN_METRICS
from tabsight.sources.tables import PROFILED_TABLES, read_table


def approx_distinct_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per column in one sketch pass (small counts exact)."""
    return union_all([A.approx_distinct(read_table(spark, base_dir, t), t) for t in PROFILED_TABLES])


def approx_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated quartiles and median of every numeric column."""
    return union_all([A.approx_quantiles(read_table(spark, base_dir, t), t) for t in PROFILED_TABLES])


def approx_top_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated five most frequent values per column."""
    return union_all([A.approx_top_values(read_table(spark, base_dir, t), t) for t in PROFILED_TABLES])


def approx_iqr_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR outliers per main metric from approximate quartiles."""
    return union_all([A.approx_iqr_outliers(read_table(spark, base_dir, t), t, ms) for t, ms in MAIN_METRICS.items()])
