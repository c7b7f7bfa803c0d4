"""Order statistics without gathering a group into one task.

Both operators range-partition the rows on (group, order key), so a group
may span many partitions.  Per-partition totals form a small table (at most
partitions x groups rows) from which each partition's starting offset is
computed; rows then get their exact global position from a local running
sum plus that offset.  Work per task is bounded by the partition size, not
by the size of the largest group.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.session import cut_lineage, staged



# Largest number of distinct values per group that one aggregation buffer may
# hold (value -> count map); larger groups use the range-partitioned method.
SINGLE_BUFFER_MAX = 1_000_000


def _by_range(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``; without a count, adaptive execution may merge
    neighbouring ranges, which keeps partition ids in key order."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def _numbered_ranges(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` by range with its partition numbers, written once: every later read sees the same partitions."""
    return cut_lineage(_by_range(df, order, partitions).withColumn("_pid", F.spark_partition_id()))


def exact_quantiles(weighted: DataFrame, keys: list[str], value: str, weight: str,
                    probs: list[float], names: list[str], partitions: int | None = None,
                    distinct: bool = False) -> DataFrame:
    """(keys.., names..): exact quantiles with linear interpolation at p*(n-1).

    ``weighted`` holds (keys.., value, weight) with weight = occurrences of
    the value in its group.  Repeated values are combined first unless the
    caller states they are already ``distinct`` per group.
    """
    ks = list(keys)
    if distinct:
        w = weighted.select(*ks, value, F.col(weight).cast("long").alias("_w"))
    else:
        w = staged(weighted.groupBy(*ks, value).agg(F.sum(weight).cast("long").alias("_w")), "weights")
    largest = w.groupBy(*ks).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0]
    if largest is None:
        return w.select(*ks, *[F.lit(None).cast("double").alias(nm) for nm in names]).limit(0)
    if largest <= SINGLE_BUFFER_MAX:
        # Proven small: each group's value -> count map fits one buffer.
        q = w.groupBy(*ks).agg(F.percentile(F.col(value), list(probs), F.col("_w")).alias("_q"))
        return q.select(*ks, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
    return _range_quantiles(w, ks, value, probs, names, partitions)


def _range_quantiles(w: DataFrame, ks: list[str], value: str, probs: list[float], names: list[str],
                     partitions: int | None) -> DataFrame:
    """Exact quantiles of (keys.., value, _w) rows via range-partitioned running counts."""
    order = [F.col(k).asc_nulls_first() for k in ks] + [F.col(value).asc()]
    ranged = _numbered_ranges(w, order, partitions)
    totals = ranged.groupBy("_pid", *ks).agg(F.sum("_w").alias("_pw"))
    offs = (totals.withColumn("_off", F.sum("_pw").over(Window.partitionBy(*ks).orderBy("_pid")) - F.col("_pw"))
                  .withColumn("_n", F.sum("_pw").over(Window.partitionBy(*ks)))
                  .select("_pid", *ks, "_off", "_n"))
    local = ranged.withColumn("_cum", F.sum("_w").over(
        Window.partitionBy("_pid", *ks).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    # At most partitions x groups rows; adaptive execution broadcasts it when small.
    j = local.join(offs, ["_pid"] + ks)
    j = j.withColumn("_end", F.col("_off") + F.col("_cum")).withColumn("_start", F.col("_end") - F.col("_w"))
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        targets.append((f"_lo{i}", F.floor(pos)))
        targets.append((f"_hi{i}", F.ceil(pos)))
    for name, expr in targets:
        j = j.withColumn(name, expr)
    hit = F.lit(False)
    for name, _ in targets:
        hit = hit | ((F.col("_start") <= F.col(name)) & (F.col(name) < F.col("_end")))
    cand = j.where(hit)
    aggs = [F.first("_n").alias("_n")]
    for name, _ in targets:
        aggs.append(F.max(F.when((F.col("_start") <= F.col(name)) & (F.col(name) < F.col("_end")),
                                 F.col(value))).alias(f"{name}_v"))
    r = cand.groupBy(*ks).agg(*aggs)
    outs = []
    for i, (p, nm) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.col(f"_lo{i}_v"), F.col(f"_hi{i}_v")
        outs.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(nm))
    return r.select(*ks, *outs)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based, gap-free position in ``order`` (ties broken arbitrarily but stably)."""
    ranged = _numbered_ranges(df, order, partitions)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offs = counts.withColumn("_off", F.sum("_c").over(Window.orderBy("_pid")) - F.col("_c")).select("_pid", "_off")
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    # One row per partition: small by construction.
    return (local.join(F.broadcast(offs), "_pid")
                 .withColumn(name, (F.col("_off") + F.col("_r")).cast("long"))
                 .drop("_pid", "_off", "_r"))
