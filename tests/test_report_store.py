"""Runs over the report store, stopped ones included."""

import pytest

from tabsight.session import scratch_path
from tabsight.sources import report_store


def _run(spark, ids, charts, findings):
    return (spark.createDataFrame([(i,) for i in ids], "dataset_id string"),
            spark.createDataFrame(charts, "dataset_id string, chart_id string, chart_type string, rank int"),
            spark.createDataFrame(findings, "dataset_id string, insight_id string, title string, rank int"))


def test_runs_replace_their_own_datasets_and_keep_earlier_reports(spark):
    root = scratch_path(spark, "report-store-test")
    report_store.store_run(root, 1, *_run(
        spark, ["a", "b", "c"], [("a", "c2", "bar", 2), ("a", "c1", "line", 1), ("b", "c3", "line", 1)],
        [("a", "i1", "Sales fell", 1), ("b", "i2", "Sales rose", 1)]))
    second = _run(spark, ["a"], [("a", "c1", "line", 1), ("a", "c4", "scatter", 2)], [])
    # A run that stops before its report changes nothing.
    with pytest.raises(Exception, match="stopped"):
        report_store.store_run(root, 2, second[0].selectExpr("raise_error('stopped') dataset_id"), second[1], second[2])
    before = {(r.dataset_id, r.report_number): (r.charts, r.findings) for r in report_store.stored_reports(spark, root).collect()}
    assert before == {("a", 1): (["line", "bar"], ["Sales fell"]), ("b", 1): (["line"], ["Sales rose"]), ("c", 1): ([], [])}
    for _ in range(2):
        report_store.store_run(root, 2, *second)
    after = {(r.dataset_id, r.report_number): (r.charts, r.findings) for r in report_store.stored_reports(spark, root).collect()}
    # The bar chart and the finding are no longer stored, so the first report leaves them out.
    assert after == {("a", 1): (["line"], []), ("a", 2): (["line", "scatter"], []), ("b", 1): (["line"], ["Sales rose"]), ("c", 1): ([], [])}
    assert report_store.current(spark, root, "charts").count() == 3
