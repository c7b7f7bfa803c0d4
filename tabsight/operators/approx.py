"""Approximate profile mode: bounded-memory sketches instead of exact tables.

Distinct values use HyperLogLog++, quantiles the Greenwald-Khanna summary
behind ``approx_percentile`` and frequent values the frequent-items sketch
behind ``approx_top_k``; each is merged from per-task partial sketches, so
memory per task does not grow with the data.  Where a result must be exact
(small distinct counts, outlier counts given the fences), a second cheap
pass refines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions import values as V
from tabsight.operators import cells as C
from tabsight.operators import charts as K

HLL_RSD = 0.01
EXACT_BELOW = 2000
QUANTILE_ACCURACY = 10000
TOP_K_TRACKED = 10000


def approx_distinct(df: DataFrame, scope: str) -> DataFrame:
    """(table_name, column_name, non_missing, approx_unique).

    One HLL pass; columns whose estimate is small are then counted exactly
    from their (small) frequency tables, so small counts are exact.
    """
    cells = C.table_cells(df, scope)
    est = cells.groupBy("scope", "ordinal").agg(
        F.count("key").alias("non_missing"),
        F.approx_count_distinct("key", HLL_RSD).alias("approx"))
    small = est.where(F.col("approx") <= EXACT_BELOW).select("scope", "ordinal")
    exact = (cells.where(F.col("key").isNotNull()).join(F.broadcast(small), ["scope", "ordinal"], "left_semi")
                  .groupBy("scope", "ordinal", "key").agg(F.count(F.lit(1)).alias("c"))
                  .groupBy("scope", "ordinal").agg(F.count(F.lit(1)).alias("exact")))
    meta = C.column_meta(df.sparkSession, scope, df)
    r = est.join(exact, ["scope", "ordinal"], "left").join(F.broadcast(meta), ["scope", "ordinal"])
    return r.select(F.col("scope").alias("table_name"), "column_name", F.col("non_missing").cast("long"),
                    F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias("approx_unique"))


def _numeric_cells(df: DataFrame) -> tuple[DataFrame, list[str]]:
    names = [f.name for f in df.schema.fields if V.kind_of(f.dataType) == V.KIND_NUMBER]
    items = [F.struct(F.lit(i).alias("pos"), F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("double").alias("x"))
             for i, n in enumerate(names)]
    cells = df.select(F.explode(F.array(*items)).alias("c")).select("c.*").where(K.num_present(F.col("x")))
    return cells, names


def approx_quartiles_of(cells: DataFrame) -> DataFrame:
    """(pos, column_name, n, q1, median, q3) from (pos, column_name, x) cells."""
    q = cells.groupBy("pos", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    return q.select("pos", "column_name", F.col("n").cast("long"), F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def approx_quantiles(df: DataFrame, scope: str) -> DataFrame:
    if not [f for f in df.schema.fields if V.kind_of(f.dataType) == V.KIND_NUMBER]:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, n long, "
                                               "q1 double, median double, q3 double")
    cells, _ = _numeric_cells(df)
    return approx_quartiles_of(cells).select(F.lit(scope).alias("table_name"), "column_name", "n",
                                             "q1", "median", "q3")


def approx_top_values(df: DataFrame, scope: str, k: int = 5) -> DataFrame:
    """(table_name, column_name, rank, value, approx_count) from a frequent-items sketch per column."""
    items = []
    for c in C.column_infos(df):
        col = F.col(f"`{c.name}`")
        items.append(F.struct(F.lit(c.ordinal).alias("ordinal"), F.lit(c.name).alias("column_name"),
                              F.when(~V.is_missing(col, c.dtype), V.text_form(col, c.dtype)).cast("string")
                              .alias("value")))
    cells = df.select(F.explode(F.array(*items)).alias("c")).select("c.*").where(F.col("value").isNotNull())
    top = cells.groupBy("ordinal", "column_name").agg(
        F.expr(f"approx_top_k(value, {k}, {TOP_K_TRACKED})").alias("top"))
    out = top.select("column_name", F.posexplode("top").alias("i", "t"))
    return out.select(F.lit(scope).alias("table_name"), "column_name", (F.col("i") + 1).cast("int").alias("rank"),
                      F.col("t")["item"].cast("string").alias("value"),
                      F.col("t")["count"].cast("long").alias("approx_count"))


def approx_iqr_outliers(df: DataFrame, scope: str, metrics: list[str]) -> DataFrame:
    """IQR outliers with approximate quartiles and exact counts against the returned fences."""
    items = [F.struct(F.lit(i).alias("pos"), F.lit(m).alias("column_name"), F.col(f"`{m}`").cast("double").alias("x"))
             for i, m in enumerate(metrics)]
    cells = df.select(F.explode(F.array(*items)).alias("c")).select("c.*").where(K.num_present(F.col("x")))
    q = cells.groupBy("pos", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("x", HLL_RSD).alias("d_est"),
        F.percentile_approx("x", [0.25, 0.75], QUANTILE_ACCURACY).alias("q"))
    q = q.select("pos", "column_name", "n", "d_est", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    # The 4-distinct gate needs an exact answer only near 4: count at most 5 distinct values.
    few = (cells.join(F.broadcast(q.where(F.col("d_est") <= 8).select("pos")), "pos", "left_semi")
                .groupBy("pos", "x").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("pos").agg(F.count(F.lit(1)).alias("d_exact")))
    q = q.join(few, "pos", "left").withColumn("distinct", F.coalesce("d_exact", "d_est"))
    q = q.where((F.col("n") >= 8) & (F.col("distinct") >= 4))
    fences = (q.withColumn("lower", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
               .withColumn("upper", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    counted = (cells.join(F.broadcast(fences.select("pos", "lower", "upper")), "pos")
                    .groupBy("pos").agg(F.count_if((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper")))
                                        .alias("outliers")))
    r = fences.join(counted, "pos", "left").withColumn("outliers", F.coalesce("outliers", F.lit(0)))
    pct = F.round(F.col("outliers") / F.col("n") * 100, 2)
    r = r.withColumn("outlier_pct", pct)
    return r.select(F.lit(scope).alias("table_name"), "column_name", F.col("n").cast("long"), "q1", "q3",
                    F.col("outliers").cast("long"), "outlier_pct",
                    ((F.col("q3") > F.col("q1")) & (F.col("outliers") > 0) & (F.col("outlier_pct") >= 2))
                    .alias("flagged"))
