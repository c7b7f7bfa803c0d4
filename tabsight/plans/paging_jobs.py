"""Pages of rows for previews and listings, in a stable declared order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.operators.stats import row_order
from tabsight.sources.page_index import sorted_table
from tabsight.sources.tables import ROW_ORDER, read_table

MAX_PAGE = 200


def page(df: DataFrame, order: list, offset: int, limit: int) -> DataFrame:
    """Rows at positions offset .. offset+limit-1 of ``order`` plus position and total.

    The ordered offset/limit is a bounded per-task top-(offset+limit); the
    total is a one-row count joined by broadcast.
    """
    if offset < 0:
        raise ValueError("offset must be >= 0")
    if not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}")
    rows = df.orderBy(*order).offset(offset).limit(limit)
    ranked = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1 + offset).cast("long"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return ranked.crossJoin(F.broadcast(total))


def preview_page_of(df: DataFrame, leading: list[str], offset: int = 0, limit: int = 20) -> DataFrame:
    order = [F.col(f"`{c}`").asc_nulls_first() for c in row_order(df, leading)]
    p = page(df, order, offset, limit)
    return p.select("position", *[F.col(f"`{c}`") for c in df.columns], F.col("_total").alias("total_rows"))


def preview_page_job(spark: SparkSession, base_dir: str, offset: int = 0, limit: int = 20) -> DataFrame:
    """One page of retail orders in their declared row order."""
    df = read_table(spark, base_dir, "retail_orders")
    return preview_page_of(df, ROW_ORDER["retail_orders"], offset, limit)


def last_orders_page_job(spark: SparkSession, base_dir: str, size: int = 50) -> DataFrame:
    """The last page of the retail orders in their declared row order, read through an index of pages."""
    orders = sorted_table(read_table(spark, base_dir, "retail_orders"), ROW_ORDER["retail_orders"], part_rows=5_000)
    return orders.page(max(1, orders.pages(size)), size)


def dataset_listing_job(spark: SparkSession, base_dir: str, offset: int = 0, limit: int = 50) -> DataFrame:
    """Stored datasets, newest first, with column counts."""
    cat = read_table(spark, base_dir, "dataset_catalog")
    cols = read_table(spark, base_dir, "dataset_columns").groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("column_count"))
    order = [F.col("created_at").desc(), F.col("dataset_id").asc()]
    p = page(cat, order, offset, limit)
    return p.join(cols, "dataset_id", "left").select(
        "position", "dataset_id", "file_name", "file_type", "status", "created_at",
        F.coalesce("column_count", F.lit(0)).cast("long").alias("column_count"),
        F.col("_total").cast("long").alias("total")).orderBy("position")


# Reference SQL (DuckDB dialect) for the first page with the default size.
DATASET_LISTING_SQL = """
SELECT (row_number() OVER (ORDER BY c.created_at DESC, c.dataset_id) - 1)::BIGINT AS position,
       c.dataset_id, c.file_name, c.file_type, c.status, c.created_at,
       coalesce(k.n, 0)::BIGINT AS column_count, (SELECT count(*) FROM dataset_catalog)::BIGINT AS total
FROM dataset_catalog c LEFT JOIN (SELECT dataset_id, count(*) AS n FROM dataset_columns GROUP BY 1) k USING (dataset_id)
ORDER BY position LIMIT 50
"""

# The last page of 50 rows.
LAST_ORDERS_PAGE_SQL = """
SELECT * FROM retail_orders
ORDER BY loaded_at NULLS FIRST, order_id NULLS FIRST, order_date NULLS FIRST, region NULLS FIRST, channel NULLS FIRST, customer_segment NULLS FIRST,
         product_category NULLS FIRST, customer_number NULLS FIRST, units_sold NULLS FIRST, revenue NULLS FIRST, cost NULLS FIRST, discount_pct NULLS FIRST,
         returned NULLS FIRST, amount_text NULLS FIRST, notes NULLS FIRST
LIMIT 50 OFFSET (SELECT (count(*) - 1) // 50 * 50 FROM retail_orders)
"""
