"""Overviews of the business tables: all segments, categories that move together, records delivered again, growth by load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions import values as V
from tabsight.operators.cells import union_all
from tabsight.operators.comovement import pairwise_correlations
from tabsight.operators.load_profiles import load_states, profile_history
from tabsight.operators.repeated import record_samples, repeated_records
from tabsight.operators.segments import segment_overview
from tabsight.plans.chart_jobs import order_day
from tabsight.plans.profile_jobs import candidate_columns_job
from tabsight.session import cut_lineage
from tabsight.sources import sinks
from tabsight.sources.tables import PROFILED_TABLES, read_table

RECORD_KEYS = {"retail_orders": ["order_id"], "account_snapshots": ["customer_id", "snapshot_date"]}


def segment_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate metric of the business tables across the values of every candidate dimension."""
    candidates = candidate_columns_job(spark, base_dir).orderBy("rank").collect()
    frames = []
    for table in PROFILED_TABLES:
        dimensions, metrics = ([c.column_name for c in candidates if (c.table_name, c.kind) == (table, kind)] for kind in ("dimension", "metric"))
        frames.append(segment_overview(read_table(spark, base_dir, table), dimensions, metrics).select(F.lit(table).alias("table_name"), "*"))
    return union_all(frames).select("table_name", "dimension", "metric", "value", "row_count", "total", "mean", "share_pct")


def category_comovement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of the daily revenue of each two product categories."""
    orders = read_table(spark, base_dir, "retail_orders").select("product_category", order_day("order_date").alias("day"), "revenue")
    orders = orders.where(F.col("day").isNotNull() & V.is_finite(F.col("revenue")) & F.col("product_category").isNotNull())
    series = cut_lineage(orders.groupBy("product_category", "day").agg(F.round(F.sum("revenue"), 2).alias("x")))
    # One row for each category; the result has one for each two of them.
    names = series.select("product_category").distinct().withColumn("c", F.row_number().over(Window.orderBy("product_category")) - 1)
    days = series.join(names, "product_category").groupBy("day").agg(F.collect_list(F.struct("c", "x")).alias("cells"))
    pairs = pairwise_correlations(days, names.count())
    a, b = (names.select(F.col("c").alias(side), F.col("product_category").alias(f"category_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select("category_a", "category_b", F.col("n").alias("days"), F.round("r", 4).alias("r"))


def _by_record(spark: SparkSession, base_dir: str, operator: Callable[[DataFrame, list[str]], DataFrame], *columns: str) -> DataFrame:
    """``columns`` of what ``operator`` returns for each business table and the key of its records."""
    frames = []
    for table, keys in RECORD_KEYS.items():
        second = F.col(keys[1]) if len(keys) > 1 else F.lit("")
        frames.append(operator(read_table(spark, base_dir, table), keys).select(
            F.lit(table).alias("table_name"), F.col(keys[0]).alias("record_id"), second.alias("snapshot_date"), *columns))
    return union_all(frames)


def repeated_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and account snapshots that were delivered more than once, and the columns that differ."""
    return _by_record(spark, base_dir, repeated_records, "records", "duplicate_rows", "changed_columns")


def repeated_record_samples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five different versions of each order and account snapshot that was delivered more than once."""
    return _by_record(spark, base_dir, record_samples, "sample_rank", "copies", "record")


def store_load_profiles(df: DataFrame, load, path: str) -> DataFrame:
    """Profile the loads in ``df``, replace their states in the store at ``path``, and return the states of all stored loads."""
    return sinks.replaced(load_states(df, load), path, "load")


def load_profile_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile of the order table after each month's load."""
    orders, month = spark.read.parquet(f"{base_dir}/retail_orders.parquet"), F.to_date(F.trunc("loaded_at", "month"))
    stored = store_load_profiles(orders, month, f"{sinks.store_root(spark, base_dir)}/load_profiles")
    # The store may hold loads that the table has no longer.
    loads = orders.select(month.alias("load")).distinct()
    return profile_history(stored.join(loads, "load", "left_semi")).select(
        F.col("load").alias("load_month"), "column_name", "row_count", "missing_count", "missing_pct", "min_value", "max_value", "mean", "approx_unique", "approx_median")


# Reference SQL (DuckDB dialect, tables as views under their names).
_CHANGED = "CASE WHEN count(DISTINCT {0}) + (count({0}) < count(*))::INT > 1 THEN '{0}' END"
_ORDER_FIELDS = ("order_date region channel customer_segment product_category customer_number units_sold revenue cost "
                 "discount_pct returned amount_text notes loaded_at").split()
_SNAPSHOT_FIELDS = ("company_size region acquisition_channel plan monthly_revenue product_usage_score support_tickets churned "
                    "signup_source sales_cycle_days discount_percentage nps_score").split()
REPEATED_RECORDS_SQL = f"""
SELECT 'retail_orders', order_id, '', count(*), count(*) - count(DISTINCT retail_orders::VARCHAR),
       list_filter([{", ".join(map(_CHANGED.format, _ORDER_FIELDS))}], lambda c: c IS NOT NULL)
FROM retail_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'account_snapshots', customer_id, snapshot_date, count(*), count(*) - count(DISTINCT account_snapshots::VARCHAR),
       list_filter([{", ".join(map(_CHANGED.format, _SNAPSHOT_FIELDS))}], lambda c: c IS NOT NULL)
FROM account_snapshots GROUP BY customer_id, snapshot_date HAVING count(*) > 1
"""

CATEGORY_COMOVEMENT_SQL = """
WITH s AS (
  SELECT product_category AS c, try_strptime(order_date, '%Y-%m-%d')::DATE AS day, round(sum(revenue), 2) AS x
  FROM retail_orders
  WHERE revenue IS NOT NULL AND NOT isnan(revenue) AND regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL),
k AS (SELECT DISTINCT c FROM s),
p AS (
  SELECT a.c AS category_a, b.c AS category_b, count(*) AS days, min(a.x) AS la, max(a.x) AS ha, min(b.x) AS lb, max(b.x) AS hb, corr(a.x, b.x) AS r
  FROM s a JOIN s b ON a.day = b.day AND a.c < b.c GROUP BY ALL)
SELECT a.c, b.c, coalesce(days, 0), CASE WHEN days >= 3 AND la < ha AND lb < hb THEN round(r, 4) END
FROM k a JOIN k b ON a.c < b.c LEFT JOIN p ON category_a = a.c AND category_b = b.c
"""
