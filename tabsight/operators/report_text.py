"""A report's sections as rows of text, from ranked findings and the table's profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.operators.cells import union_all
from tabsight.operators.roles import role_lists
from tabsight.session import cut_lineage

KEY_FINDINGS = ["trend", "top_category", "concentration", "segment_difference", "correlation", "distribution", "outlier"]
QUALITY = ["dataset_quality", "missing_data_risk"]
CHANCES = ["trend", "top_category", "concentration", "segment_difference", "correlation"]
FAIR_SCORE = 80
MANY_MISSING = 30
#: Opens the part of a text that tells where a figure comes from.
BASIS = "Basis:"


def basis(value: Column, calculation: Column, compared: Column) -> Column:
    """Where a figure comes from, with the values that it compares."""
    sides = F.array_join(F.transform(compared, lambda c: F.format_string("%s %,.2f", c["label"], c["value"])), ", ")
    return F.concat(F.lit(f"{BASIS} "), calculation, F.lit(" = "), F.coalesce(F.format_string("%,.2f", value), F.lit("unknown")),
                    F.when(F.size(compared) > 0, F.concat(F.lit(" ("), sides, F.lit(")"))).otherwise(""), F.lit("."))


def _numbered(rows: DataFrame, section: str, order: list, most: int) -> DataFrame:
    """The first ``most`` different texts of each table."""
    first = Window.partitionBy("table_name", "text").orderBy(*order)
    kept = rows.withColumn("_again", F.row_number().over(first)).where("_again = 1")
    numbered = kept.withColumn("position", F.row_number().over(Window.partitionBy("table_name").orderBy(*order))).where(F.col("position") <= most)
    return numbered.select("table_name", F.lit(section).alias("section"), "position", "text")


def report_sections(ranked: DataFrame, quality: DataFrame, roles: DataFrame) -> DataFrame:
    """``table_name``, ``section``, ``position`` and ``text`` of each table's report.

    ``ranked`` has the findings by ``rank``; ``quality`` a row for each table and
    ``roles`` one for each column, both by ``scope``.  A table without findings
    gets a report that says so.
    """
    ranked = ranked.withColumn("basis", basis(F.col("value"), F.col("calculation"), F.col("compared")))
    gaps = F.array_sort(F.collect_list(F.when(F.col("missing_pct") >= MANY_MISSING, F.struct((-F.col("missing_pct")).alias("less"), "ordinal", "column_name"))))
    worst = roles.groupBy("scope").agg(F.array_join(F.transform(F.slice(gaps, 1, 5), lambda c: F.format_string("%s (%.2f%%)", c["column_name"], -c["less"])), ", ").alias("worst"))
    tables = quality.join(role_lists(roles), "scope").join(worst, "scope").withColumnRenamed("scope", "table_name")
    tables = cut_lineage(tables.join(ranked.groupBy("table_name").agg(
        F.count_if(F.col("metric") == "duplicate_row_count").alias("told_duplicates"), F.count(F.lit(1)).alias("findings")), "table_name", "left"))
    poor = F.col("quality_score") < FAIR_SCORE

    def told(condition: Column, text: Column) -> DataFrame:
        return ranked.where(condition).select("table_name", F.col("rank").cast("int").alias("at"), text.alias("text"))

    def fixed(condition: Column, at: int, text: Column) -> DataFrame:
        return tables.where(condition).select("table_name", F.lit(at).alias("at"), text.alias("text"))

    kind, always = F.col("insight_type"), F.lit(True)
    sections = {
        "dataset_overview": (1, [fixed(always, 1, F.format_string(
            "%,d rows; %d numeric, %d categorical, %d datetime, %d id and %d text columns; quality %.2f of 100 (%s).", "row_count", F.size("numeric_columns"),
            F.size("categorical_columns"), F.size("datetime_columns"), F.size("id_columns"), F.size("text_columns"), "quality_score", "band"))]),
        "executive_summary": (4, [
            told(F.col("rank") <= 3, F.col("summary")),
            fixed(F.col("findings").isNull(), 1, F.lit("Nothing in this table stands out by the rules applied, so this report only describes its contents.")),
            fixed(poor, 100, F.format_string("Data quality is low (%.2f of 100), which may distort the figures above.", "quality_score"))]),
        "key_findings": (6, [told(kind.isin(KEY_FINDINGS), F.concat_ws(" ", "summary", "basis"))]),
        "risks": (5, [
            told(kind.isin([*QUALITY, "outlier"]) | (F.col("severity") == "high"), F.concat_ws(" ", "summary", "basis")),
            fixed((F.col("duplicate_rows") > 0) & (F.coalesce("told_duplicates", F.lit(0)) == 0), 100,
                  F.format_string("%,d rows repeat an earlier one; unless they are meant to, sums and counts come out too high.", "duplicate_rows"))]),
        "opportunities": (4, [told(kind.isin(CHANCES), F.format_string("%s. Worth a closer look: %s.", F.col("title"), F.array_join("columns", ", ")))]),
        "recommendations": (6, [
            told(F.col("recommendation").isNotNull(), F.col("recommendation")),
            fixed(poor, 100, F.lit("Resolve the listed quality warnings, or name them wherever these figures are shown.")),
            fixed(always, 101, F.lit("Check any figure you pass on against its basis in the appendix of this report."))]),
        "data_quality_notes": (7, [
            fixed(always, -3, F.format_string("Quality %.2f of 100 with %,d warnings; %.2f%% of all cells are empty.", "quality_score", "warning_count", "missing_cell_pct")),
            fixed(always, -2, F.format_string("Repeated rows: %,d.", "duplicate_rows")),
            fixed(F.col("worst") != "", -1, F.format_string("Columns with the most gaps: %s.", "worst")),
            told(kind.isin(QUALITY), F.col("summary"))]),
        "evidence_appendix": (1_000, [told(always, F.to_json(F.struct("insight_id", "insight_type", "metric", "value", "compared", "calculation", "rows_affected")))]),
    }
    return union_all([_numbered(union_all(parts), name, ["at", "text"], most) for name, (most, parts) in sections.items()])
