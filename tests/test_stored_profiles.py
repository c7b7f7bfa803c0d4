"""Stored datasets are decoded once, and their results replaced by dataset."""

import glob

import pytest
from pyspark.sql import functions as F

from tabsight.plans.records_jobs import RecordsProfile
from tabsight.sources.records import decoded_records


def test_a_profile_decodes_each_record_once(spark):
    records = spark.createDataFrame([("a", i, f'{{"day": "2024-01-{i % 28 + 1:02d}", "units": {i % 7}}}') for i in range(40)], "dataset_id string, row_index long, record string")
    columns = spark.createDataFrame([("a", 0, "day", "Day"), ("a", 1, "units", "Units")], "dataset_id string, position int, name string, original_name string")
    seen = spark.sparkContext.accumulator(0)

    def counted(cells):
        seen.add(1)
        return cells
    decoded = decoded_records(records, columns)
    profile = RecordsProfile(decoded.withColumn("cells", F.udf(counted, decoded.schema["cells"].dataType)("cells")), columns)
    roles = profile.roles()
    assert {r.column_name: (r.inferred_type, r.unique_count) for r in roles.collect()} == {"day": ("datetime", 28), "units": ("numeric", 7)}
    assert [tuple(r) for r in profile.dataset_rows(roles).select("row_count", "duplicate_rows").collect()] == [(40, 12)]
    assert seen.value == 40
