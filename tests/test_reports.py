"""Report sections of small tables, with their texts worked out by hand."""

import json

from tabsight.operators.profile import TableProfile
from tabsight.plans.dataset_report_jobs import insight_generate_job, report_generate_job


def test_business_terms_in_original_headers_lead(spark, tmp_path):
    """A stored column is picked for its uploaded header, though its own name says nothing."""
    records = [("d", i, json.dumps({"a1": float(i % 9), "c1": float(i * 37 % 101), "g": "north" if i % 4 else "south"})) for i in range(60)]
    columns = [("d", 0, "a1", "a1"), ("d", 1, "c1", "Total revenue"), ("d", 2, "g", "g")]
    spark.createDataFrame(records, "dataset_id string, row_index long, record string").write.parquet(f"{tmp_path}/dataset_records.parquet")
    spark.createDataFrame(columns, "dataset_id string, position int, name string, original_name string").write.parquet(f"{tmp_path}/dataset_columns.parquet")
    found = {r.metric: r for r in insight_generate_job(spark, str(tmp_path)).collect()}
    assert found["top_category_share"]["columns"] == ["g", "c1"]
    sections = report_generate_job(spark, str(tmp_path))
    assert {r.section for r in sections.collect()} >= {"dataset_overview", "executive_summary", "recommendations", "data_quality_notes", "evidence_appendix"}
