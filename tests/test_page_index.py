import random
import re

import pytest

from tabsight.sources.page_index import sorted_table


def test_pages_follow_the_order_and_read_their_parts_only(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2, 2, 2, 3]), f"v{rng.randrange(900)}", rng.choice([None, 0.5, 1.5])) for _ in range(2000)]
    table = sorted_table(spark.createDataFrame(rows, "k int, `the value` string, x double"), ["k"], part_rows=150)
    expected = sorted(rows, key=lambda r: tuple((v is not None, v or 0) if not isinstance(v, str) else v for v in r))
    assert table.pages(70) == 29 and table.index().count() > 8
    for number in (1, 2, 15, 29, 30):
        assert [tuple(r) for r in table.page(number, 70).collect()] == expected[(number - 1) * 70:number * 70]
    plan = table.page(15, 70)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*_part#\d+ (IN \(\d+,\d+\)|= \d+)", plan)


def test_empty_table_and_wrong_numbers(spark):
    table = sorted_table(spark.createDataFrame([], "k int, v string"), ["k"])
    assert table.pages(10) == 0 and table.page(1, 10).collect() == []
    with pytest.raises(ValueError):
        table.page(0, 10)
