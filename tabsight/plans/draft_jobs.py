"""Checks of machine-rewritten report paragraphs against their source text.

A rewrite is accepted only when it exists, is not blank and introduces no
number that the source does not contain.  Report-level checks work on
exploded number tokens grouped by (report, value), so no report's text is
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions import numbers as NUM
from tabsight.sources.tables import read_table

# Report sections whose paragraph count a rewrite must keep.
LIST_SECTIONS = ["key_findings", "risks", "opportunities", "recommendations", "data_quality_notes"]


def rewrite_verdicts(drafts: DataFrame) -> DataFrame:
    """(draft_id, verdict, unsupported, final_text) + passthrough keys."""
    src = NUM.number_values(F.col("source_text"))
    new = NUM.number_values(F.col("rewrite_text"))
    extra = F.array_sort(F.array_except(new, src))
    d = drafts.withColumn("_extra", extra)
    verdict = (F.when(F.col("rewrite_text").isNull(), "missing")
               .when(NUM.is_blank(F.col("rewrite_text")), "blank")
               .when(F.size("_extra") > 0, "unsupported_number")
               .otherwise("accepted"))
    d = d.withColumn("verdict", verdict)
    unsupported = F.when(F.col("verdict") == "unsupported_number",
                         F.transform("_extra", NUM.decimal_text)).otherwise(F.array().cast("array<string>"))
    final = F.when(F.col("verdict") == "accepted", F.col("rewrite_text")).otherwise(F.col("source_text"))
    return d.withColumn("unsupported", unsupported).withColumn("final_text", final).drop("_extra")


def narrative_rewrite_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each paragraph rewrite."""
    d = rewrite_verdicts(read_table(spark, base_dir, "report_drafts"))
    return d.select("draft_id", "verdict", "unsupported", "final_text")


def report_paragraph_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final paragraphs per report section in stored order."""
    d = rewrite_verdicts(read_table(spark, base_dir, "report_drafts"))
    report_ds = d.groupBy("report_id").agg(
        F.min_by("dataset_id", F.struct("position", "draft_id")).alias("dataset_id"))
    sec = d.groupBy("report_id", "section").agg(
        F.array_sort(F.collect_list(F.struct("position", "draft_id", "final_text"))).alias("_p"),
        F.count(F.lit(1)).cast("int").alias("paragraph_count"),
        F.count_if(F.col("verdict") == "accepted").cast("int").alias("rewritten_count"))
    return sec.join(report_ds, "report_id").select(
        "report_id", "section", "dataset_id", F.transform("_p", lambda x: x["final_text"]).alias("paragraphs"),
        "paragraph_count", "rewritten_count")


def report_number_grounding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every number in a report's rewrites must occur in its source text."""
    d = read_table(spark, base_dir, "report_drafts")
    src = d.select("report_id", F.explode(NUM.number_values(F.col("source_text"))).alias("v"),
                   F.lit(1).alias("in_src"), F.lit(0).alias("in_new"))
    new = d.where(F.col("rewrite_text").isNotNull()).select(
        "report_id", F.explode(NUM.number_values(F.col("rewrite_text"))).alias("v"),
        F.lit(0).alias("in_src"), F.lit(1).alias("in_new"))
    per_value = src.unionByName(new).groupBy("report_id", "v").agg(
        F.max("in_src").alias("s"), F.max("in_new").alias("n"))
    unsupported = per_value.where((F.col("n") == 1) & (F.col("s") == 0)).groupBy("report_id").agg(
        F.transform(F.array_sort(F.collect_list("v")), NUM.decimal_text).alias("unsupported"))
    counts = d.groupBy("report_id").agg(
        F.count_if(F.col("rewrite_text").isNull()).cast("int").alias("failed_calls"),
        F.count_if(F.col("rewrite_text").isNotNull() & NUM.is_blank(F.col("rewrite_text"))).cast("int")
        .alias("blank_rewrites"))
    r = counts.join(unsupported, "report_id", "left").withColumn(
        "unsupported", F.coalesce("unsupported", F.array().cast("array<string>")))
    verdict = F.when((F.size("unsupported") > 0) | (F.col("failed_calls") > 0) | (F.col("blank_rewrites") > 0),
                     "rejected").otherwise("accepted")
    return r.select("report_id", "unsupported", "failed_calls", "blank_rewrites", verdict.alias("verdict"))


def section_parity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Did a rewrite keep the paragraph count of each list section?"""
    d = read_table(spark, base_dir, "report_drafts")
    kept = F.col("rewrite_text").isNotNull() & ~NUM.is_blank(F.col("rewrite_text"))
    counts = d.where(F.col("section").isin(LIST_SECTIONS)).groupBy("report_id", "section").agg(
        F.count(F.lit(1)).alias("source_count"), F.count_if(kept).alias("rewrite_count"))
    grid = d.select("report_id").distinct().select(
        "report_id", F.explode(F.array(*[F.lit(s) for s in LIST_SECTIONS])).alias("section"))
    g = grid.join(counts, ["report_id", "section"], "left").select(
        "report_id", "section", F.coalesce("source_count", F.lit(0)).cast("int").alias("source_count"),
        F.coalesce("rewrite_count", F.lit(0)).cast("int").alias("rewrite_count"))
    g = g.withColumn("equal", F.col("source_count") == F.col("rewrite_count"))
    ok = g.groupBy("report_id").agg(F.bool_and("equal").alias("report_ok"))
    return g.join(ok, "report_id")


# Reference SQL (DuckDB dialect, tables as views under their names).
SECTION_PARITY_SQL = """
WITH s AS (SELECT unnest(['key_findings', 'risks', 'opportunities', 'recommendations', 'data_quality_notes']) AS section),
r AS (SELECT DISTINCT report_id FROM report_drafts),
c AS (SELECT r.report_id, s.section,
             count(d.draft_id)::INTEGER AS source_count,
             count(d.draft_id) FILTER (WHERE d.rewrite_text IS NOT NULL AND trim(d.rewrite_text) <> '')::INTEGER AS rewrite_count
      FROM r CROSS JOIN s LEFT JOIN report_drafts d ON d.report_id = r.report_id AND d.section = s.section
      GROUP BY 1, 2)
SELECT report_id, section, source_count, rewrite_count, source_count = rewrite_count AS equal,
       bool_and(source_count = rewrite_count) OVER (PARTITION BY report_id) AS report_ok
FROM c
"""
