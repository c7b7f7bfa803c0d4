"""Charts, findings and reports for every stored dataset at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators import batch_analysis as B
from tabsight.operators import recommend as RC
from tabsight.operators import roles as R
from tabsight.operators.report_text import report_sections
from tabsight.plans import records_jobs as RJ
from tabsight.plans.profile_jobs import candidate_columns_of
from tabsight.session import cut_lineage, staged
from tabsight.sources.records import decoded_records


class DatasetAnalysis:
    """Profile, slots and analysis rows of datasets, computed once per job from their decoded rows and their columns."""

    def __init__(self, decoded: DataFrame, columns: DataFrame):
        rp = RJ.RecordsProfile(decoded, columns)
        self.decoded = rp.decoded
        self.roles = cut_lineage(rp.roles())
        ds = rp.dataset_rows(self.roles)
        self.quality = cut_lineage(ds.select(
            F.col("dataset_id").alias("scope"), "row_count", "column_count", "missing_cells", "missing_cell_pct",
            "duplicate_rows", "duplicate_pct", "warning_count", "quality_score",
            R.band_expr(F.col("quality_score")).alias("band")))
        # Business terms are looked for in the headers as uploaded, too.
        headers = columns.select(F.col("dataset_id").alias("scope"), F.col("position").cast("int").alias("ordinal"), F.col("original_name").alias("label"))
        labelled = self.roles.join(headers.dropDuplicates(["scope", "ordinal"]), ["scope", "ordinal"], "left")
        slots = cut_lineage(B.dataset_slots(self.roles, candidate_columns_of(labelled)))
        self.names = cut_lineage(B.slot_names(slots))
        self.wide = staged(B.analysis_rows(rp.decoded, slots), "analysis")

    def charts(self) -> DataFrame:
        return RC.rank_charts(B.chart_specs(self.wide, self.names))

    def ranked_insights(self) -> DataFrame:
        return RC.rank_insights(B.insights(self.wide, self.names, self.roles, self.quality))


def stored_analysis(spark: SparkSession, base_dir: str) -> DatasetAnalysis:
    records, columns = RJ._inputs(spark, base_dir)
    return DatasetAnalysis(decoded_records(records, columns), columns)


def chart_recommend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to eight ranked charts with their data for every stored dataset."""
    c = stored_analysis(spark, base_dir).charts()
    return c.withColumnRenamed("table_name", "dataset_id")


def insight_generate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to twelve ranked, evidence-backed findings for every stored dataset."""
    r = stored_analysis(spark, base_dir).ranked_insights()
    return r.select(F.col("table_name").alias("dataset_id"), "rank", "insight_id", "insight_type", "metric",
                    "columns", "severity", "confidence", "title", "summary", "value", "rows_affected",
                    "calculation", "explanation", "recommendation")


def report_generate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered report section rows for every stored dataset."""
    a = stored_analysis(spark, base_dir)
    return report_sections(cut_lineage(a.ranked_insights()), a.quality, a.roles).withColumnRenamed("table_name", "dataset_id")
