"""Profile jobs on two small tables whose results are worked out by hand."""

import datetime

import pytest

from tabsight.plans import paging_jobs
from tabsight.plans import profile_jobs as jobs

DAY = datetime.datetime(2024, 1, 1)
ORDERS = [(f"O{i:03d}", ["West", "west", "Ost"][i % 3] if i % 10 else None, i % 4 * 1.5 if i % 6 else float("nan"), str(i) if i < 38 else "n/a",
           DAY + datetime.timedelta(days=i), None if i % 5 else "x" * 60) for i in range(40)]
ORDERS += [ORDERS[0]] * 2
SNAPSHOTS = [(f"A{i}", f"2024-02-{i + 1:02d}", i % 2) for i in range(20)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ORDERS, "order_id string, region string, revenue double, amount_text string, loaded_at timestamp_ntz, notes string").repartition(3).write.parquet(f"{folder}/retail_orders.parquet")
    spark.createDataFrame(SNAPSHOTS, "customer_id string, snapshot_date string, churned int").write.parquet(f"{folder}/account_snapshots.parquet")
    return folder


def rows(df, *key):
    return {tuple(r[k] for k in key): tuple(v for c, v in r.asDict().items() if c not in key) for r in df.collect()}


def test_first_values_in_row_order(spark, base):
    found = rows(jobs.sample_values_job(spark, base), "column_name", "sample_rank")
    assert [found["order_id", i][0] for i in range(1, 6)] == ["O000", "O000", "O000", "O001", "O002"]
    assert [found["revenue", i][0] for i in range(1, 6)] == ["1.5", "3", "4.5", "0", "1.5"]
    assert [found["region", i][0] for i in range(1, 4)] == ["west", "Ost", "West"]
    assert found["loaded_at", 4] == ("2024-01-02 00:00:00",)


def test_lengths_and_sizes(spark, base):
    lengths = rows(jobs.text_lengths_job(spark, base), "table_name", "column_name")
    regions = [len(r[1]) for r in ORDERS if r[1]]
    assert lengths["retail_orders", "region"] == (round(sum(regions) / len(regions), 2), 4)
    assert lengths["retail_orders", "notes"] == (60.0, 60) and lengths["account_snapshots", "churned"] == (1.0, 1)
    sizes = rows(jobs.memory_estimate_job(spark, base), "table_name", "column_name")
    assert sizes["retail_orders", "revenue"] == (42 * 8, 1646) and sizes["retail_orders", "notes"] == (10 * 60, 1646)
    assert sizes["account_snapshots", "churned"] == (20 * 4, 330)


def test_warnings_score_and_lists(spark, base):
    assert set(rows(jobs.column_warnings_job(spark, base), "table_name", "column_name", "code")) == {
        ("retail_orders", "order_id", "POSSIBLE_ID_COLUMN"), ("retail_orders", "amount_text", "NUMERIC_STORED_AS_TEXT"),
        ("retail_orders", "notes", "CONSTANT_COLUMN"), ("retail_orders", "notes", "HIGH_MISSINGNESS"), ("account_snapshots", "customer_id", "POSSIBLE_ID_COLUMN")}
    # 47 of 252 cells are missing and 2 of 42 rows repeat; with the duplicates there are 5 warnings.
    assert rows(jobs.quality_score_job(spark, base), "table_name") == {
        ("retail_orders",): (18.65, 4.76, 5, round(100 - 0.8 * 18.65 - 0.7 * 4.76 - 15, 2), "needs_review"), ("account_snapshots",): (0.0, 0.0, 1, 97.0, "clean")}
    assert rows(jobs.role_lists_job(spark, base), "table_name") == {
        ("retail_orders",): (["revenue", "amount_text"], ["region"], ["loaded_at"], ["order_id"], ["notes"]),
        ("account_snapshots",): ([], ["churned"], ["snapshot_date"], ["customer_id"], [])}
    review = rows(jobs.review_lists_job(spark, base), "table_name", "column_name")
    assert [review["retail_orders", c][3] for c in ("notes", "revenue", "region", "order_id")] == [1, 2, 3, None]
    assert review["retail_orders", "amount_text"] == (False, True, True, None) and ("account_snapshots", "churned") not in review


def test_extras(spark, base):
    extras = rows(jobs.profile_extras_job(spark, base), "table_name", "column_name")
    assert extras["retail_orders", "amount_text"] == (7.75, 27.25, 3, 0, None, 38)
    assert extras["retail_orders", "loaded_at"] == (None, None, None, None, 1, 38)
    assert extras["account_snapshots", "snapshot_date"] == (None, None, None, None, 1, 0)
    assert len(extras) == 4


def test_pages_of_rows(spark, base):
    page = paging_jobs.preview_page_job(spark, base, offset=2, limit=3).orderBy("position").collect()
    assert [(r.position, r.order_id, r.total_rows) for r in page] == [(2, "O000", 42), (3, "O001", 42), (4, "O002", 42)]
    assert paging_jobs.preview_page_job(spark, base, offset=42).collect() == []
    with pytest.raises(ValueError):
        paging_jobs.preview_page_job(spark, base, limit=201)


def test_samples_are_the_first_values_and_need_no_sorted_table(spark):
    rows = [(i % 50, f"v{i:03d}", None if i % 3 else float(i)) for i in range(200)]
    samples = jobs.sample_values_of(spark.createDataFrame(rows, "k int, v string, x double"), ["k", "v", "x"], 3)
    assert samples._jdf.queryExecution().executedPlan().toString().count("TakeOrderedAndProject") == 3
    assert {(r.column_name, r.sample_rank): r.value for r in samples.collect()} == {
        ("k", 1): "0", ("k", 2): "0", ("k", 3): "0", ("v", 1): "v000", ("v", 2): "v050", ("v", 3): "v100",
        ("x", 1): "0", ("x", 2): "150", ("x", 3): "51"}
