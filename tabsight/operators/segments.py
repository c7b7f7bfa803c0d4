"""Every metric of a table by every value of every dimension, from one scan and one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions import values as V
from tabsight.session import cut_lineage


def segment_overview(df: DataFrame, dimensions: list[str], metrics: list[str]) -> DataFrame:
    """``dimension``, ``metric``, ``value``, ``row_count``, ``total``, ``mean`` and ``share_pct`` for all pairs of the given columns.

    A row counts for a pair where both are non-missing; text counts as a metric
    where it is a plain decimal number.  Values are compared exactly and shown as
    text.  ``share_pct`` is null where the pair's totals add up to 0.  Each row
    of the table feeds one partial sum for each dimension, so a value that
    very many rows share costs one row for each task in the shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if not dimensions or not metrics:
        return df.sparkSession.createDataFrame([], "dimension string, metric string, value string, row_count bigint, total double, mean double, share_pct double")

    def cell(i: int, name: str):
        column = F.col(f"`{name}`")
        return F.struct(F.lit(i).alias("d"), F.when(~V.is_missing(column, types[name]), V.exact_key(column, types[name])).alias("key"))

    cells = df.select(*(V.numeric_value(F.col(f"`{m}`"), types[m]).alias(f"m{i}") for i, m in enumerate(metrics)),
                      F.inline(F.array(*(cell(i, d) for i, d in enumerate(dimensions)))))
    # Kept, as the shares need it twice; it has one row for each value.
    sums = cut_lineage(cells.where("key is not null").groupBy("d", "key").agg(
        *(F.struct(F.lit(m).alias("metric"), F.count(f"m{i}").alias("row_count"), F.sum(f"m{i}").alias("total")).alias(f"s{i}") for i, m in enumerate(metrics))))
    name, shown = F.lit(None).cast("string"), F.lit(None).cast("string")
    for i, d in enumerate(dimensions):
        name = F.when(F.col("d") == i, d).otherwise(name)
        shown = F.when(F.col("d") == i, V.display_text(F.col("key"), F.lit(V.kind_of(types[d])), F.lit(types[d].simpleString()))).otherwise(shown)
    rows = sums.select(name.alias("dimension"), shown.alias("value"), F.inline(F.array(*(f"s{i}" for i in range(len(metrics)))))).where("row_count > 0")
    # One row for each pair of columns.
    whole = rows.groupBy("dimension", "metric").agg(F.sum("total").alias("whole"))
    share = F.when(F.col("whole") != 0, F.round(F.col("total") / F.col("whole") * 100, 2))
    return rows.join(F.broadcast(whole), ["dimension", "metric"]).select(
        "dimension", "metric", "value", "row_count", "total", (F.col("total") / F.col("row_count")).alias("mean"), share.alias("share_pct"))
