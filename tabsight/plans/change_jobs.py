"""What drove the change of a metric between two years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.operators.charts import num_present
from tabsight.plans.chart_jobs import order_day
from tabsight.sources.tables import read_table

DRIVER_DIMENSIONS = ["region", "channel", "customer_segment", "product_category"]


def change_drivers(df: DataFrame, year: Column, metric: Column, dimensions: list[str], before: int, after: int) -> DataFrame:
    """(dimension, value, before, after, change, change_share, driver_rank): one row per value of each dimension.

    Rows without a metric or of other years take no part; null is a value of
    its own.  A share is that of the whole change, and null when nothing
    changed.  Each row feeds one partial sum per dimension, so only one row per
    value and task is shuffled.
    """
    rows = df.select(year.alias("year"), metric.cast("double").alias("m"), *dimensions).where(
        F.col("year").isin(before, after) & num_present(F.col("m")))
    parts = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dimensions]))
    sums = rows.select("year", "m", parts.alias("part")).groupBy("part.dimension", "part.value").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("m")).otherwise(0.0)).alias(name)
          for y, name in ((before, "before"), (after, "after"))])
    every = Window.partitionBy("dimension")
    change = F.col("after") - F.col("before")
    total = F.sum("after").over(every) - F.sum("before").over(every)
    by_size = every.orderBy(F.abs("change").desc(), F.col("value").asc_nulls_first())
    return (sums.withColumn("change", change)
                .withColumn("change_share", F.when(total != 0, F.col("change") / total))
                .withColumn("driver_rank", F.row_number().over(by_size)))


def revenue_change_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions, channels, segments and categories behind the change in retail revenue from 2024 to 2025."""
    df = read_table(spark, base_dir, "retail_orders")
    return change_drivers(df, F.year(order_day("order_date")), F.col("revenue"), DRIVER_DIMENSIONS, 2024, 2025)


REVENUE_CHANGE_DRIVERS_SQL = """
WITH o AS (
  SELECT year(try_strptime(order_date, '%Y-%m-%d')) AS y, revenue::DOUBLE AS m, region, channel, customer_segment, product_category
  FROM retail_orders
  WHERE regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2}') AND revenue IS NOT NULL AND NOT isnan(revenue)),
v AS (
  SELECT 'region' AS dimension, region AS value, y, m FROM o
  UNION ALL SELECT 'channel', channel, y, m FROM o
  UNION ALL SELECT 'customer_segment', customer_segment, y, m FROM o
  UNION ALL SELECT 'product_category', product_category, y, m FROM o),
s AS (
  SELECT dimension, value, coalesce(sum(m) FILTER (y = 2024), 0) AS before, coalesce(sum(m) FILTER (y = 2025), 0) AS after
  FROM v WHERE y IN (2024, 2025) GROUP BY ALL),
t AS (SELECT sum(m) FILTER (y = 2025) - sum(m) FILTER (y = 2024) AS total FROM o)
SELECT dimension, value, before, after, after - before AS change, (after - before) / nullif(total, 0) AS change_share,
       row_number() OVER (PARTITION BY dimension ORDER BY abs(after - before) DESC, value NULLS FIRST)::INT AS driver_rank
FROM s, t
"""
