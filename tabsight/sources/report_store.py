"""Charts, findings and reports of datasets, kept from run to run.

A run appends its charts and findings under a mark of its own and then, as its
last step, one report for each of its datasets.  Charts and findings count only
once a report carries their mark, so a run that stopped midway leaves nothing
behind that a reader could see, and can simply be started again.  Where a run
was finished more than once, its last attempt counts.  Each dataset's charts and
findings are those of its latest run; reports of earlier runs stay.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARK = ["dataset_id", "run", "attempt"]


def _ids_in_order(items: DataFrame, item_id: str, name: str) -> DataFrame:
    ranked = F.array_sort(F.collect_list(F.struct("rank", item_id)))
    return items.groupBy("dataset_id").agg(F.transform(ranked, lambda item: item[item_id]).alias(name))


def store_run(root: str, run: int, datasets: DataFrame, charts: DataFrame, findings: DataFrame) -> None:
    """Store a run's ``charts`` and ``findings``, and a report on each of its ``datasets`` that names them by rank.

    All have a ``dataset_id``; charts have a ``chart_id``, findings an
    ``insight_id``, both a ``rank``.  Later runs have higher numbers, and a run
    that is started again keeps its own.
    """
    mark = f"run={run}/attempt=a{time.time_ns():020d}-{uuid.uuid4().hex}"
    charts.write.parquet(f"{root}/charts/{mark}")
    findings.write.parquet(f"{root}/findings/{mark}")
    spark = datasets.sparkSession
    named = datasets.select("dataset_id").distinct()
    for kind, item_id in (("charts", "chart_id"), ("findings", "insight_id")):
        named = named.join(_ids_in_order(spark.read.parquet(f"{root}/{kind}/{mark}"), item_id, kind), "dataset_id", "left")
    named.write.parquet(f"{root}/reports/{mark}")


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """Reports that count, with ``report_number`` from 1 and whether each is its dataset's ``latest``."""
    reports = spark.read.parquet(f"{root}/reports")
    once = Window.partitionBy("dataset_id", "run").orderBy(F.desc("attempt"))
    by_run = Window.partitionBy("dataset_id").orderBy("run")
    kept = reports.withColumn("nth", F.row_number().over(once)).where("nth = 1").drop("nth")
    return kept.withColumn("report_number", F.row_number().over(by_run)).withColumn("latest", F.lead("run").over(by_run).isNull())


def current(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The stored ``charts`` or ``findings`` of every dataset, of its latest run only."""
    return spark.read.parquet(f"{root}/{kind}").join(_finished(spark, root).where("latest").select(MARK), MARK, "left_semi").drop("run", "attempt")


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """(dataset_id, report_number, charts, findings): chart types and finding titles that each report names, in its order.

    Items that are no longer stored are left out.
    """
    reports = _finished(spark, root)
    out = reports.select("dataset_id", "report_number")
    for kind, item_id, text in (("charts", "chart_id", "chart_type"), ("findings", "insight_id", "title")):
        named = reports.select("dataset_id", "report_number", F.posexplode(kind).alias("at", item_id))
        shown = named.join(current(spark, root, kind).select("dataset_id", item_id, F.col(text).alias("text")), ["dataset_id", item_id])
        texts = shown.groupBy("dataset_id", "report_number").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("items"))
        out = out.join(texts.select("dataset_id", "report_number", F.col("items.text").alias(kind)), ["dataset_id", "report_number"], "left")
    none = F.array().cast("array<string>")
    return out.select("dataset_id", "report_number", F.coalesce("charts", none).alias("charts"), F.coalesce("findings", none).alias("findings"))
