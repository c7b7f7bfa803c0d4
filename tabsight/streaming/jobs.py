"""Incremental profile counters, daily revenue and upload ingestion.

All three keep their state in the streaming checkpoint, so a stopped query
restarted on the same checkpoint continues where it left off.  Aggregates
are emitted in complete mode and written with ``foreachBatch`` as a full
overwrite of a small result table, which makes a replayed micro-batch
harmless.  No watermark is set: late records (loaded long after their order
day) must still update their day, and the state is bounded by the number
of columns / calendar days, not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabsight.functions import values as V
from tabsight.session import cut_lineage
from tabsight.sources import sinks
from tabsight.sources import uploads as U

OUTCOMES = "file_id long, status string, error_code string, encoding string, row_count long, column_count int, warnings array<string>"


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``: all that are there in one micro-batch, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def missing_counters(stream: DataFrame) -> DataFrame:
    """Running (column_name, row_count, missing_count) of a stream of rows."""
    items = [F.struct(F.lit(f.name).alias("column_name"),
                      V.is_missing(F.col(f"`{f.name}`"), f.dataType).cast("int").alias("m"))
             for f in stream.schema.fields]
    cells = stream.select(F.explode(F.array(*items)).alias("c")).select("c.*")
    return cells.groupBy("column_name").agg(F.count(F.lit(1)).alias("row_count"), F.sum("m").alias("missing_count"))


def daily_revenue(stream: DataFrame, day: Column, metric: Column) -> DataFrame:
    """Running (day, total, row_count); every record updates its own day."""
    rows = stream.select(day.alias("day"), metric.cast("double").alias("m")).where(
        F.col("day").isNotNull() & F.col("m").isNotNull() & ~F.isnan("m"))
    return rows.groupBy("day").agg(F.sum("m").alias("total"), F.count(F.lit(1)).alias("row_count"))


def start_aggregate(agg: DataFrame, checkpoint: str, sink_path: str) -> StreamingQuery:
    """Run an aggregate stream over everything available now, then stop."""
    return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(_overwrite_sink(sink_path)).trigger(availableNow=True).start())


def _ingest_batch(store: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.dropDuplicates(["file_id"])
        if batch_id > 0:
            done = upload_outcomes_store(spark, store, "file_id long, batch_id long").where(F.col("batch_id") != batch_id)
            files = files.join(done.select("file_id"), "file_id", "left_anti")
        parsed = cut_lineage(U.parsed_uploads(files).withColumn("dataset_id", U.dataset_id_of(F.col("file_id"))))
        # Outcomes come last: they tell later batches which files are done.
        for name, table in (("dataset_columns", U.dataset_columns(parsed)), ("dataset_rows", U.dataset_rows(parsed)),
                            ("outcomes", parsed.select("dataset_id", *U.OUTCOME))):
            sinks.replace_partitions(table.withColumn("batch_id", F.lit(batch_id)), f"{store}/{name}", "batch_id")
    return process


def start_upload_ingest(stream: DataFrame, checkpoint: str, store: str) -> StreamingQuery:
    """Parse uploaded files as they arrive into outcomes, columns and rows; each file id exactly once.

    A replayed micro-batch overwrites its own batch partition, and files
    already stored by earlier batches are skipped.
    """
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_ingest_batch(store)).trigger(availableNow=True).start())


def upload_outcomes_store(spark: SparkSession, store: str, schema: str = OUTCOMES) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{store}/outcomes")
