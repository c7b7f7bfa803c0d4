"""Pearson correlations of many columns with gaps, from masked matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value

SUMS = "a int, b int, n bigint, sum_a double, sum_b double, squares_a double, squares_b double, products double"
#: Spread, as a share of the mean square distance from a column's mean, up to which values count as constant.
CONSTANT = 1e-13


def pairwise_correlations(rows: DataFrame, n_columns: int, least: int = 3) -> DataFrame:
    """``a``, ``b`` (places, a < b), ``n`` and ``r`` for all pairs of ``n_columns`` columns, from one pass over the rows after one for the means.

    ``rows`` has ``cells``, an array of structs of a column's place ``c`` and its
    double ``x``; places that are not listed, null and NaN are gaps.  Each pair uses the rows in which both are present; ``n`` counts
    them.  ``r`` is null where they are fewer than ``least`` or either column is
    constant in them.  Without rows there are no pairs.  A task adds up four
    matrices of ``n_columns`` squared, so this suits up to some thousand columns.
    """
    means = {c: x for c, x in rows.select(F.inline("cells")).where("x is not null and not isnan(x)").groupBy("c").agg(F.avg("x")).collect()}
    centre = np.array([means.get(c, 0.0) for c in range(n_columns)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares, products = np.zeros((4, n_columns, n_columns))
        seen = False
        for batch in batches:
            if not batch.num_rows:
                continue
            seen = True
            cells = batch.column("cells")
            flat, owner = cells.flatten(), np.repeat(np.arange(batch.num_rows), cells.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            x = np.full((batch.num_rows, n_columns), np.nan)
            x[owner, flat.field("c").to_numpy()] = flat.field("x").to_numpy(zero_copy_only=False)
            x -= centre
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(float)
            n += there.T @ there
            sums += x.T @ there
            squares += (x * x).T @ there
            products += x.T @ x
        if seen:
            a, b = np.triu_indices(n_columns, 1)
            columns = a.astype(np.int32), b.astype(np.int32), n[a, b].astype(np.int64), sums[a, b], sums[b, a], squares[a, b], squares[b, a], products[a, b]
            yield from pa.Table.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in SUMS.split(", ")]).to_batches(100_000)

    # Fewer, longer tasks: each sends a row for every pair.
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    total = rows.select("cells").coalesce(tasks).mapInArrow(add_up, SUMS).groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")))

    def spread(side: str):
        return F.col(f"squares_{side}") - F.col(f"sum_{side}") * F.col(f"sum_{side}") / F.col("n")

    varies = (spread("a") > CONSTANT * F.col("squares_a")) & (spread("b") > CONSTANT * F.col("squares_b"))
    r = (F.col("products") - F.col("sum_a") * F.col("sum_b") / F.col("n")) / F.sqrt(spread("a") * spread("b"))
    return total.select("a", "b", "n", F.when((F.col("n") >= least) & varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


ship_by_value(__name__)
