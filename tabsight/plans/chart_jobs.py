"""Chart-data jobs over the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions import dates as D
from tabsight.functions import values as V
from tabsight.operators import charts as K
from tabsight.operators import stats as S
from tabsight.operators.cells import union_all
from tabsight.sources.tables import ROW_ORDER, read_table

# Metrics of the subscription heatmap, in display order.
SNAPSHOT_METRICS = ["monthly_revenue", "product_usage_score", "support_tickets", "churned",
                    "sales_cycle_days", "discount_percentage"]
# Dimensions checked for the concentration chart of retail revenue.
CONCENTRATION_DIMENSIONS = ["region", "product_category", "channel"]


def order_day(column: str) -> F.Column:
    """Calendar day of a text column where it is a real date written yyyy-MM-dd, else null."""
    return F.to_date(D.parse_with_format(F.col(column), D.ISO_DAY))


def daily_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total retail revenue per order day, with the line-chart gate."""
    df = read_table(spark, base_dir, "retail_orders")
    day = order_day("order_date")
    return K.daily_totals(df, day, F.col("revenue")).select(
        "day", "total", F.col("row_count").cast("long"), "kept")


def topn_other_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by product category: ten largest plus one remainder bar."""
    df = read_table(spark, base_dir, "retail_orders")
    return K.top_n_with_other(df, F.col("product_category"), F.col("revenue"))


def category_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per region for the ten most frequent regions."""
    df = read_table(spark, base_dir, "retail_orders")
    return K.top_counts(df, F.col("region")).withColumnRenamed("label", "region")


def concentration_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the largest bar hold >= 30 % of the shown total, per dimension?"""
    df = read_table(spark, base_dir, "retail_orders")
    frames = []
    for dim in CONCENTRATION_DIMENSIONS:
        bars = K.top_n_with_other(df, F.col(dim), F.col("revenue"))
        frames.append(K.concentration(bars).select(F.lit(dim).alias("dimension"), "*"))
    return union_all(frames)


def histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of retail revenue."""
    df = read_table(spark, base_dir, "retail_orders")
    return K.histogram(df, F.col("revenue"))


def scatter_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 500 usable (revenue, cost) pairs in row order."""
    df = read_table(spark, base_dir, "retail_orders")
    order = [F.col(f"`{c}`") for c in S.row_order(df, ROW_ORDER["retail_orders"])]
    return K.scatter_points(df, F.col("revenue"), F.col("cost"), order)


def correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson matrix of the subscription metrics (pairwise complete)."""
    df = read_table(spark, base_dir, "account_snapshots")
    return K.correlation_matrix(df, SNAPSHOT_METRICS)


def box_plot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-number summaries of monthly revenue per plan."""
    df = read_table(spark, base_dir, "account_snapshots")
    return K.box_summary(df, F.col("plan"), F.col("monthly_revenue")).withColumnRenamed("grp", "plan")


def stacked_bar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by channel and customer segment, ten largest channels."""
    df = read_table(spark, base_dir, "retail_orders")
    s = K.stacked_sums(df, F.col("channel"), F.col("customer_segment"), F.col("revenue"))
    return s.select(F.col("p").alias("channel"), F.col("p_rank").alias("channel_rank"),
                    F.col("s").alias("customer_segment"), "value")


def _readout(name: str, rows: DataFrame, by_abs: bool = False) -> DataFrame:
    """(chart, highest_*, lowest_*, point_count) of (seq, label, value) rows."""
    key = F.abs(F.col("value")) if by_abs else F.col("value")
    r = rows.where(F.col("value").isNotNull())
    return r.agg(F.min_by("label", F.struct((-key).alias("k"), F.col("seq"))).alias("highest_label"),
                 F.min_by("value", F.struct((-key).alias("k"), F.col("seq"))).alias("highest_value"),
                 F.min_by("label", F.struct(key.alias("k"), F.col("seq"))).alias("lowest_label"),
                 F.min_by("value", F.struct(key.alias("k"), F.col("seq"))).alias("lowest_value"),
                 F.count(F.lit(1)).alias("point_count")).select(F.lit(name).alias("chart"), "*")


def chart_readout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words-ready facts per chart: highest and lowest label, point count."""
    daily = daily_series_job(spark, base_dir).select(
        F.col("day").cast("string").alias("seq"), F.date_format("day", "yyyy-MM-dd").alias("label"),
        F.col("total").alias("value"))
    top = topn_other_job(spark, base_dir).select(
        F.lpad(F.col("rank").cast("string"), 6, "0").alias("seq"), F.col("category").alias("label"), "value")
    hist = histogram_job(spark, base_dir).select(
        F.lpad(F.col("bin_index").cast("string"), 6, "0").alias("seq"),
        F.col("bin_index").cast("string").alias("label"), F.col("count").cast("double").alias("value"))
    pos = {c: i for i, c in enumerate(SNAPSHOT_METRICS)}
    idx = F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))])
    corr = correlation_matrix_job(spark, base_dir).where(idx[F.col("x")] < idx[F.col("y")]).select(
        F.concat(F.col("x"), F.lit("\u0001"), F.col("y")).alias("seq"),
        F.concat_ws(" / ", "x", "y").alias("label"), F.col("r").alias("value"))
    return union_all([_readout("daily_series", daily), _readout("topn_other", top),
                      _readout("histogram", hist), _readout("correlation_matrix", corr, by_abs=True)])


def _usable(name: str, values: DataFrame) -> DataFrame:
    v = values.where(V.is_finite(F.col("v")))
    return v.agg(F.count(F.lit(1)).alias("finite_values"), F.count_distinct("v").alias("distinct_values")).select(
        F.lit(name).alias("chart"), F.col("finite_values").cast("long"), F.col("distinct_values").cast("long"),
        ((F.col("finite_values") > 0) & (F.col("distinct_values") > 1)).alias("usable"))


def usable_charts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charts whose data has a finite number and more than one distinct value."""
    def cells(df, cols):
        return df.select(F.explode(F.array(*[F.col(c).cast("double") for c in cols])).alias("v"))
    parts = [
        ("daily_series", cells(daily_series_job(spark, base_dir), ["total"])),
        ("topn_other", cells(topn_other_job(spark, base_dir), ["value"])),
        ("category_counts", cells(category_counts_job(spark, base_dir), ["row_count"])),
        ("histogram", cells(histogram_job(spark, base_dir), ["count"])),
        ("scatter_points", cells(scatter_points_job(spark, base_dir), ["x", "y"])),
        ("correlation_matrix", cells(correlation_matrix_job(spark, base_dir), ["r"])),
        ("box_plot", cells(box_plot_job(spark, base_dir), ["min", "q1", "median", "q3", "max"])),
        ("stacked_bar", cells(stacked_bar_job(spark, base_dir), ["value"])),
    ]
    return union_all([_usable(n, d) for n, d in parts])


# Reference SQL (DuckDB dialect, tables as views under their names).
CATEGORY_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, region)::INTEGER AS rank, region, count(*)::BIGINT AS row_count
FROM retail_orders WHERE region IS NOT NULL GROUP BY region
ORDER BY rank LIMIT 10
"""

TOPN_OTHER_SQL = """
WITH s AS (
  SELECT product_category AS category, sum(revenue)::DOUBLE AS value FROM retail_orders
  WHERE product_category IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY value DESC, category) AS rn FROM s)
SELECT rn::INTEGER AS rank, category, value, false AS is_other FROM r WHERE rn <= 10
UNION ALL
SELECT 11, 'Other', sum(value), true FROM r WHERE rn > 10 HAVING count(*) > 0
"""

DAILY_SERIES_SQL = """
WITH d AS (
  SELECT try_strptime(order_date, '%Y-%m-%d')::DATE AS day, sum(revenue)::DOUBLE AS total, count(*)::BIGINT AS row_count
  FROM retail_orders
  WHERE regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
    AND revenue IS NOT NULL AND NOT isnan(revenue)
  GROUP BY 1)
SELECT day, total, row_count,
       (count(*) OVER () >= 2 AND max(total) OVER () > min(total) OVER ()) AS kept
FROM d
"""

BOX_PLOT_SQL = """
SELECT plan, count(*)::BIGINT AS count, round(min(monthly_revenue), 6) AS min,
       round(quantile_cont(monthly_revenue, 0.25), 6) AS q1, round(quantile_cont(monthly_revenue, 0.5), 6) AS median,
       round(quantile_cont(monthly_revenue, 0.75), 6) AS q3, round(max(monthly_revenue), 6) AS max
FROM account_snapshots
WHERE plan IS NOT NULL AND monthly_revenue IS NOT NULL AND NOT isnan(monthly_revenue)
GROUP BY plan HAVING count(*) >= 2
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT revenue AS x FROM retail_orders WHERE revenue IS NOT NULL AND NOT isnan(revenue)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, count(DISTINCT x) AS d FROM v),
p AS (SELECT lo, hi, least(10, greatest(3, floor(sqrt(n))))::INTEGER AS bins FROM s WHERE n >= 5 AND d >= 3),
b AS (SELECT v.x, p.lo, p.hi, p.bins, (p.hi - p.lo) / p.bins AS width FROM v, p),
k AS (SELECT *, 1 + len(list_filter(range(1, bins), lambda i: lo + i * width < x)) AS bin_index FROM b)
SELECT bin_index::INTEGER AS bin_index,
       CASE WHEN bin_index = 1 THEN lo - 0.001 * (hi - lo) ELSE lo + (bin_index - 1) * width END AS lower,
       CASE WHEN bin_index = bins THEN hi ELSE lo + bin_index * width END AS upper,
       count(*)::BIGINT AS count
FROM k GROUP BY bin_index, lo, hi, bins, width
"""

CONCENTRATION_GATE_SQL = """
WITH base AS (
  SELECT 'region' AS dimension, region AS category, revenue FROM retail_orders
  UNION ALL SELECT 'product_category', product_category, revenue FROM retail_orders
  UNION ALL SELECT 'channel', channel, revenue FROM retail_orders),
s AS (SELECT dimension, category, sum(revenue) AS value FROM base
      WHERE category IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value DESC, category) AS rn FROM s),
bars AS (SELECT dimension, rn AS rank, category AS label, value FROM r WHERE rn <= 10
         UNION ALL SELECT dimension, 11, 'Other', sum(value) FROM r WHERE rn > 10 GROUP BY dimension),
t AS (SELECT dimension, label, value, sum(value) OVER (PARTITION BY dimension) AS total,
             row_number() OVER (PARTITION BY dimension ORDER BY value DESC, rank) AS k FROM bars)
SELECT dimension, label AS top_label, value AS top_value, total,
       CASE WHEN total > 0 THEN round(value / total, 4) END AS share,
       (total > 0 AND round(value / total, 4) >= 0.30) AS passes
FROM t WHERE k = 1
"""

STACKED_BAR_SQL = """
WITH p AS (SELECT channel, customer_segment, sum(revenue) AS v FROM retail_orders
           WHERE revenue IS NOT NULL AND NOT isnan(revenue) AND channel IS NOT NULL AND customer_segment IS NOT NULL
           GROUP BY 1, 2),
t AS (SELECT channel, sum(v) AS t FROM p GROUP BY 1),
k AS (SELECT channel, row_number() OVER (ORDER BY t DESC, channel) AS channel_rank FROM t QUALIFY channel_rank <= 10),
s AS (SELECT DISTINCT customer_segment FROM p)
SELECT k.channel, k.channel_rank::INTEGER AS channel_rank, s.customer_segment, coalesce(p.v, 0.0) AS value
FROM k CROSS JOIN s LEFT JOIN p ON p.channel = k.channel AND p.customer_segment = s.customer_segment
"""

SCATTER_POINTS_SQL = """
WITH k AS (
  SELECT revenue AS x, cost AS y,
         row_number() OVER (ORDER BY loaded_at NULLS FIRST, order_id NULLS FIRST, order_date NULLS FIRST,
                            region NULLS FIRST, channel NULLS FIRST, customer_segment NULLS FIRST,
                            product_category NULLS FIRST, customer_number NULLS FIRST, units_sold NULLS FIRST,
                            revenue NULLS FIRST, cost NULLS FIRST, discount_pct NULLS FIRST, returned NULLS FIRST,
                            amount_text NULLS FIRST, notes NULLS FIRST) AS point_index
  FROM retail_orders
  WHERE revenue IS NOT NULL AND NOT isnan(revenue) AND cost IS NOT NULL AND NOT isnan(cost)),
f AS (SELECT * FROM k WHERE point_index <= 500)
SELECT point_index::INTEGER AS point_index, x, y FROM f
WHERE (SELECT count(*) >= 5 AND count(DISTINCT x) >= 2 AND count(DISTINCT y) >= 2 FROM f)
"""
