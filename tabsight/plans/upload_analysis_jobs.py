"""From uploaded files to profiles, charts and findings, and from one version of a file to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions import values as V
from tabsight.operators.joins import lookup_join
from tabsight.plans.dataset_report_jobs import DatasetAnalysis
from tabsight.plans.records_jobs import RecordsProfile
from tabsight.plans.upload_jobs import ingest_uploads, upload_store
from tabsight.sources import report_store, sinks
from tabsight.sources.tables import read_table


def _number_key(text: F.Column) -> F.Column:
    """Text of a plain decimal number that is equal for equal numbers; whole numbers keep all their digits."""
    whole = F.regexp_replace(F.regexp_replace(text, r"^\+", ""), r"^(-?)0+(?=\d)", "$1")
    return (F.when(text.rlike(r"^[+-]?0+$"), "0").when(text.rlike(r"^[+-]?\d+$"), whole)
             .otherwise(V.double_text(text.cast("double"))))


def decoded_uploads(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Rows of ingested uploads in the shape of decoded records.

    A column whose values are all plain decimal numbers holds numbers, any
    other one texts.
    """
    values = rows.select("dataset_id", F.posexplode("texts").alias("position", "text")).where("text is not null")
    numeric = values.groupBy("dataset_id", "position").agg(F.bool_and(V.is_number_text(V.trimmed(F.col("text")))).alias("numeric"))
    described = columns.join(numeric, ["dataset_id", "position"], "left").select("dataset_id", F.struct("position", "name", "numeric").alias("c"))
    lists = described.groupBy("dataset_id").agg(F.array_sort(F.collect_list("c")).alias("cols"))

    def cell(c):
        text = F.get("texts", c["position"])
        return F.struct(c["position"].alias("position"), c["name"].alias("name"),
                        F.when(text.isNull(), "null").when(c["numeric"], "number").otherwise("string").alias("kind"),
                        F.when(c["numeric"], _number_key(V.trimmed(text))).otherwise(text).alias("value"))
    return lookup_join(rows, lists, ["dataset_id"]).select("dataset_id", "row_index", F.transform("cols", cell).alias("cells"))


def upload_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome, data quality, chart types and finding titles of every uploaded file.

    Column profiles, charts with their points, findings with their evidence and
    the error codes of failed files are stored along the way.
    """
    root = upload_store(spark, base_dir)
    outcomes, columns, rows = ingest_uploads(spark, read_table(spark, base_dir, "upload_files"), root)
    analysis = DatasetAnalysis(decoded_uploads(rows, columns), columns)
    sinks.replace_rows(analysis.roles.withColumnRenamed("scope", "dataset_id"), f"{root}/column_profiles")
    reports = f"{root}/reports"
    report_store.store_run(reports, 1, columns, analysis.charts().withColumnRenamed("table_name", "dataset_id"),
                           analysis.ranked_insights().withColumnRenamed("table_name", "dataset_id"))
    quality = analysis.quality.select(F.col("scope").alias("dataset_id"), "missing_cells", "duplicate_rows", "quality_score")
    named = outcomes.join(quality, "dataset_id", "left").join(report_store.stored_reports(spark, reports), "dataset_id", "left")
    none = F.array().cast("array<string>")
    return named.select("file_id", "status", "error_code", "row_count", "column_count", "missing_cells", "duplicate_rows", "quality_score",
                        F.coalesce("charts", none).alias("charts"), F.coalesce("findings", none).alias("findings"))


def upload_version_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that were added, removed or retyped since the previous upload of the same file name, and those that were not."""
    uploads = read_table(spark, base_dir, "upload_files")
    outcomes, columns, rows = ingest_uploads(spark, uploads, upload_store(spark, base_dir))
    profile = RecordsProfile(decoded_uploads(rows, columns), columns).roles()
    first = Window.partitionBy("scope", "column_name").orderBy("ordinal")
    profile = profile.withColumn("nth", F.row_number().over(first)).where("nth = 1").select(
        F.col("scope").alias("dataset_id"), F.col("column_name").alias("name"), F.col("inferred_type").alias("type"), "missing_pct")
    described = profile.join(outcomes.select("dataset_id", "file_id"), "dataset_id").drop("dataset_id")

    by_time = Window.partitionBy(F.lower("file_name")).orderBy("uploaded_at", "file_id")
    parsed = uploads.select("file_id", "file_name", "uploaded_at").join(outcomes.where("status = 'parsed'").select("file_id"), "file_id")
    versions = parsed.select("file_id", F.lag("file_id").over(by_time).alias("previous_file_id")).where("previous_file_id is not null")
    new = versions.join(described, "file_id").withColumnsRenamed({"type": "new_type", "missing_pct": "new_missing_pct"})
    old = versions.join(described.withColumnsRenamed({"file_id": "previous_file_id", "type": "old_type", "missing_pct": "old_missing_pct"}), "previous_file_id")
    change = (F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed")
               .when(F.col("old_type") != F.col("new_type"), "retyped").otherwise("same"))
    return new.join(old, ["file_id", "previous_file_id", "name"], "full").select(
        "file_id", "name", "previous_file_id", change.alias("change"), "old_type", "new_type", "old_missing_pct", "new_missing_pct")
