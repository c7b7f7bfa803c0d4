"""Recommended charts and findings of small built tables, worked out by hand."""

import json

from pyspark.sql import functions as F

from tabsight.operators import batch_analysis as B
from tabsight.operators.profile import TableProfile
from tabsight.plans.dataset_report_jobs import chart_recommend_job, insight_generate_job
from tabsight.plans.records_jobs import RecordsProfile
from tabsight.sources.records import decoded_records

PLANS = ["basic", "plus", "pro"]


def sales_rows():
    return [(f"2024-01-{i % 28 + 1:02d}", PLANS[i % 3], float(i % 3 * 100 + i), float(i * i % 17)) for i in range(60)]


def stored_dataset(spark, folder):
    """A dataset without a metric, one with a metric, and one without records."""
    records = [("tickets", i, json.dumps({"region": "north" if i % 4 else "south"})) for i in range(40)]
    records += [("sales", i, json.dumps({"day": d, "plan": p, "amount": a})) for i, (d, p, a, _) in enumerate(sales_rows())]
    columns = [("tickets", 0, "region"), ("sales", 0, "day"), ("sales", 1, "plan"), ("sales", 2, "amount"), ("empty", 0, "a")]
    spark.createDataFrame(records, "dataset_id string, row_index long, record string").write.parquet(f"{folder}/dataset_records.parquet")
    (spark.createDataFrame(columns, "dataset_id string, position int, name string").withColumn("original_name", F.col("name"))
          .write.parquet(f"{folder}/dataset_columns.parquet"))


def test_stored_datasets(spark, tmp_path):
    stored_dataset(spark, tmp_path)
    charts = {(c.dataset_id, c.chart_type): c for c in chart_recommend_job(spark, str(tmp_path)).collect()}
    assert [(p.label, p.value) for p in charts["tickets", "bar"].data] == [("north", 30.0), ("south", 10.0)]
    assert charts["tickets", "bar"].title == "Rows by Region" and ("tickets", "horizontal_bar") in charts
    days = [p.label for p in charts["sales", "line"].data]
    assert days == sorted(days) and len(days) == 28
    assert [(p["label"], p["low"], p["high"], p["count"]) for p in charts["sales", "box_plot"].data] == [
        ("basic", 0.0, 57.0, 20), ("plus", 101.0, 158.0, 20), ("pro", 202.0, 259.0, 20)]
    found = {(r.dataset_id, r.metric): r for r in insight_generate_job(spark, str(tmp_path)).collect()}
    share = found["tickets", "top_category_share"]
    assert (share.value, share.severity, share["columns"], share.rows_affected) == (75.0, "high", ["region"], 40)


def test_records_pick_their_analysis_values_in_place(spark):
    records = spark.createDataFrame([("a", 0, '{"x": " 5 ", "y": "2024-03-01", "z": "up"}'), ("a", 1, '{"x": "n/a"}'), ("b", 0, '{"x": 1}')],
                                    "dataset_id string, row_index long, record string")
    columns = spark.createDataFrame([("a", 2, "x"), ("a", 5, "y"), ("a", 7, "z"), ("b", 0, "x")], "dataset_id string, position int, name string")
    slots = spark.createDataFrame([("a", "m0", 2, None), ("a", "t0", 5, 1), ("a", "d0", 7, None), ("a", "box", 7, None)], "scope string, slot string, ordinal int, fmt int")
    rows = B.analysis_rows(decoded_records(records, columns), slots)
    got = [(r.row_index, r.m0_num, str(r.t0_day), r.d0_txt, r.box_txt, r.m1_num, r.sp_txt) for r in rows.orderBy("row_index").collect()]
    assert got == [(0, 5.0, "2024-03-01", "up", "up", None, None), (1, None, "None", None, None, None, None)]
    # Only the lists of columns and slots are grouped, never the records.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2


def test_duplicate_records_know_missing_values_by_their_place(spark):
    records = spark.createDataFrame([("a", i, r) for i, r in enumerate(['{"x": "1"}', '{"y": "1"}', '{"x": 1}', '{"x": "1", "y": null}'])],
                                    "dataset_id string, row_index long, record string")
    columns = spark.createDataFrame([("a", 0, "x"), ("a", 1, "y")], "dataset_id string, position int, name string")
    counts = RecordsProfile(decoded_records(records, columns), columns).row_counts()
    assert (counts.first().row_count, counts.first().duplicate_rows) == (4, 1)
    # Records are compared by hashes of their values, without writing each one as text.
    assert "StructsToJson" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_profile_of_an_empty_table(spark):
    p = TableProfile(spark.createDataFrame([], "a string, b double, c long"), "none", [])
    rows = [(r.column_name, r.row_count, r.missing_count, r.unique_count, r.inferred_type, r.role) for r in p.roles.orderBy("ordinal").collect()]
    assert rows == [(c, 0, 0, 0, "unknown", "ignored") for c in "abc"]
    assert [(r.column_name, r.row_count, r.unique_count) for r in p.counts.orderBy("ordinal").collect()] == [(c, 0, 0) for c in "abc"]
