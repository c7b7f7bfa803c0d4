"""The stored records behind findings on duplicates, missing values and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions import values as V
from tabsight.operators import batch_analysis as B
from tabsight.operators.joins import lookup_join
from tabsight.plans.dataset_report_jobs import DatasetAnalysis
from tabsight.session import cut_lineage
from tabsight.sources import records as REC
from tabsight.sources.tables import read_table

ROW = ["dataset_id", "metric", "column_name", "row_index", "first_row_index", "value"]


def finding_records(records: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per finding and record that it counts, with the record's text.

    A duplicate names the first record that it repeats, an outlier its number.
    """
    analysis = DatasetAnalysis(REC.decoded_records(records, columns), columns)
    decoded = analysis.decoded
    found = cut_lineage(analysis.ranked_insights().select(
        F.col("table_name").alias("dataset_id"), "metric", F.coalesce(F.get("columns", F.lit(0)), F.lit("")).alias("column_name")))
    no_row, no_value = F.lit(None).cast("long").alias("first_row_index"), F.lit(None).cast("double").alias("value")

    rows = lookup_join(decoded, found.where("metric = 'duplicate_row_count'"), ["dataset_id"])
    rows = rows.select("dataset_id", "metric", "column_name", "row_index", F.sha2(REC.row_content(), 256).alias("content"))
    repeated = rows.groupBy("dataset_id", "content").agg(F.min("row_index").alias("first_row_index"), F.count("*").alias("n")).where("n > 1").drop("n")
    duplicates = lookup_join(rows, repeated, ["dataset_id", "content"]).where("row_index > first_row_index")

    # Columns of the same name hold the same values; the first one stands for all.
    places = columns.groupBy("dataset_id", F.col("name").alias("column_name")).agg(F.min("position").cast("int").alias("position"))
    cells = REC.record_cells(decoded).select("dataset_id", "row_index", "position", F.col("value").alias("text"))
    gaps = found.where("metric in ('missing_percentage', 'missing_count')").join(places, ["dataset_id", "column_name"])
    missing = lookup_join(cells.where("text is null"), gaps, ["dataset_id", "position"])

    fences = found.where("metric = 'iqr_outlier_count'").join(B.outlier_fences(analysis.wide, analysis.names), ["dataset_id", "column_name"])
    numbers = lookup_join(cells, fences.join(places, ["dataset_id", "column_name"]), ["dataset_id", "position"])
    outliers = numbers.withColumn("value", V.parse_number_text(V.trimmed(F.col("text")))).where("value < lower or value > upper")

    behind = (duplicates.select(*ROW[:5], no_value).unionByName(missing.select(*ROW[:4], no_row, no_value))
                        .unionByName(outliers.select(*ROW[:4], no_row, "value")))
    return behind.join(records.select("dataset_id", "row_index", "record"), ["dataset_id", "row_index"]).select(*ROW, "record")


def finding_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records behind the findings of every stored dataset."""
    return finding_records(read_table(spark, base_dir, "dataset_records"), read_table(spark, base_dir, "dataset_columns"))
