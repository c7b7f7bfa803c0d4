"""Chart datasets: each returns the tidy rows a chart plots, plus its gate.

All are aggregates over one or two columns (Catalyst prunes the scan to
them).  Every operator takes optional grouping ``keys``: with none it
charts one table; with ``["scope"]`` it charts every dataset of a long
table at once, each result row carrying its dataset.  Top-N selections are
bounded: a global ordered limit (per-task top-k) without keys, or
``row_number() <= n`` per key, which Spark plans as a partial group limit
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.operators import ordered as O

TOP_N = 10
SCATTER_POINTS = 500


def present(col: Column) -> Column:
    """Non-null and not NaN (works for any type)."""
    return col.isNotNull() & ~F.coalesce(F.isnan(col.cast("double")), F.lit(False))


def num_present(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def _k(keys) -> list[str]:
    return list(keys or [])


def _whole(keys) -> Window:
    """Window over all rows of a key (the small per-key result tables)."""
    return Window.partitionBy(*_k(keys))


def _top_rows(df: DataFrame, keys, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows per key in ``order`` with their 1-based rank."""
    ks = _k(keys)
    if not ks:
        first = df.orderBy(*order).limit(n)
        return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*ks).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def daily_totals(df: DataFrame, day: Column, metric: Column, keys=()) -> DataFrame:
    """(keys.., day, total, row_count, kept): metric summed per day with the line gate.

    kept: at least 2 days and the largest total exceeds the smallest.
    """
    ks = _k(keys)
    rows = df.select(*ks, day.alias("day"), metric.cast("double").alias("m")).where(
        F.col("day").isNotNull() & num_present(F.col("m")))
    per_day = rows.groupBy(*ks, "day").agg(F.sum("m").alias("total"), F.count(F.lit(1)).alias("row_count"))
    w = _whole(keys)
    gate = ((F.count(F.lit(1)).over(w) >= 2) & (F.max("total").over(w) > F.min("total").over(w)))
    return per_day.withColumn("kept", gate)


def top_n_with_other(df: DataFrame, dimension: Column, metric: Column, n: int = TOP_N, keys=()) -> DataFrame:
    """(keys.., rank, category, value, is_other): n largest sums plus one remainder bar."""
    ks = _k(keys)
    rows = df.select(*ks, dimension.cast("string").alias("category"), metric.cast("double").alias("m")).where(
        F.col("category").isNotNull() & num_present(F.col("m")))
    sums = rows.groupBy(*ks, "category").agg(F.sum("m").alias("value"))
    first = _top_rows(sums, keys, [F.col("value").desc(), F.col("category")], n)
    top = first.select(*ks, F.col("rank").cast("int"), "category", "value", F.lit(False).alias("is_other"))
    shown = first.select(*ks, "category")
    shown = F.broadcast(shown) if not ks else shown
    rest = (sums.join(shown, ks + ["category"], "left_anti")
            .groupBy(*ks).agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("k"))
            .where(F.col("k") > 0)
            .select(*ks, F.lit(n + 1).cast("int").alias("rank"), F.lit("Other").alias("category"),
                    "value", F.lit(True).alias("is_other")))
    return top.unionByName(rest)


def top_counts(df: DataFrame, dimension: Column, n: int = TOP_N, keys=()) -> DataFrame:
    """(keys.., rank, label, row_count): the n most frequent values, no remainder."""
    ks = _k(keys)
    counts = (df.select(*ks, dimension.alias("label")).where(F.col("label").isNotNull())
                .groupBy(*ks, "label").agg(F.count(F.lit(1)).alias("row_count")))
    first = _top_rows(counts, keys, [F.col("row_count").desc(), F.col("label")], n)
    return first.select(*ks, F.col("rank").cast("int"), "label", F.col("row_count").cast("long"))


def concentration(bars: DataFrame, label: str = "category", value: str = "value", keys=()) -> DataFrame:
    """(keys.., top_label, top_value, total, share, passes) over a bar table with rank."""
    ks = _k(keys)
    agg = bars.groupBy(*ks).agg(
        F.min_by(F.col(label), F.struct(-F.col(value), F.col("rank"))).alias("top_label"),
        F.max(F.col(value)).alias("top_value"), F.sum(F.col(value)).alias("total"))
    share = F.when(F.col("total") > 0, F.round(F.col("top_value") / F.col("total"), 4))
    return agg.select(*ks, "top_label", "top_value", "total", share.alias("share"),
                      ((F.col("total") > 0) & (share >= 0.30)).alias("passes"))


def histogram(df: DataFrame, metric: Column, keys=()) -> DataFrame:
    """(keys.., bin_index, lower, upper, count): equal-width, right-closed bins.

    bins = min(10, max(3, floor(sqrt(n)))); needs n >= 5 and 3 distinct
    values.  A value goes to the first bin whose right edge it does not
    exceed, so values on an edge fall in the lower bin and the minimum in
    bin 1.  The range summary (one row per key) is joined back.
    """
    ks = _k(keys)
    vals = df.select(*ks, metric.cast("double").alias("x")).where(num_present(F.col("x")))
    rng = vals.groupBy(*ks).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                                F.count_distinct("x").alias("d"))
    rng = (rng.where((F.col("n") >= 5) & (F.col("d") >= 3))
              .withColumn("bins", F.least(F.lit(10), F.greatest(F.lit(3), F.floor(F.sqrt("n")))).cast("int"))
              .withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
              .withColumn("edges", F.transform(F.sequence(F.lit(1), F.col("bins") - 1),
                                               lambda i: F.col("lo") + i * F.col("width"))))
    rng = rng.select(*ks, "lo", "hi", "bins", "width", "edges")
    # Without keys the range is a single row, so the join is a broadcast of one row.
    binned = vals.crossJoin(F.broadcast(rng)) if not ks else vals.join(rng, ks)
    binned = binned.withColumn("bin_index", (F.size(F.filter("edges", lambda e: e < F.col("x"))) + 1).cast("int"))
    counts = binned.groupBy(*ks, "bin_index", "lo", "hi", "bins", "width").agg(F.count(F.lit(1)).alias("count"))
    lower = F.when(F.col("bin_index") == 1, F.col("lo") - 0.001 * (F.col("hi") - F.col("lo"))).otherwise(
        F.col("lo") + (F.col("bin_index") - 1) * F.col("width"))
    upper = F.when(F.col("bin_index") == F.col("bins"), F.col("hi")).otherwise(
        F.col("lo") + F.col("bin_index") * F.col("width"))
    return counts.select(*ks, "bin_index", lower.alias("lower"), upper.alias("upper"), F.col("count").cast("long"))


def scatter_points(df: DataFrame, x: Column, y: Column, order: list[Column],
                   limit: int = SCATTER_POINTS, keys=()) -> DataFrame:
    """(keys.., point_index, x, y): the first ``limit`` rows with both values.

    The result is empty (per key) unless it has >= 5 points and 2 distinct
    x and y values.
    """
    ks = _k(keys)
    rows = df.select(*ks, *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                     x.cast("double").alias("x"), y.cast("double").alias("y")).where(
        num_present(F.col("x")) & num_present(F.col("y")))
    okeys = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order))]
    pts = _top_rows(rows, keys, okeys, limit, "point_index").withColumn("point_index", F.col("point_index").cast("int"))
    whole = _whole(keys)
    gate = ((F.count(F.lit(1)).over(whole) >= 5)
            & (F.size(F.collect_set("x").over(whole)) >= 2)
            & (F.size(F.collect_set("y").over(whole)) >= 2))
    return pts.withColumn("_ok", gate).where("_ok").select(*ks, "point_index", "x", "y")


def correlation_pairs(df: DataFrame, columns: list[str], keys=()) -> DataFrame:
    """(keys.., x, y, r, pairs) for every unordered pair incl. the diagonal, one pass.

    Pairwise complete rows; population covariance over population std
    devs, computed with Spark's numerically stable moment aggregates.
    r is null when fewer than 2 pairs or a zero std.
    """
    ks = _k(keys)
    aggs, names = [], []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            xa, xb = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
            both = num_present(xa) & num_present(xb)
            k = f"p{i}_{j}"
            names.append((a, b, k))
            aggs += [F.count_if(both).alias(f"{k}_n"),
                     F.covar_pop(F.when(both, xa), F.when(both, xb)).alias(f"{k}_c"),
                     F.stddev_pop(F.when(both, xa)).alias(f"{k}_sa"),
                     F.stddev_pop(F.when(both, xb)).alias(f"{k}_sb")]
    one = df.groupBy(*ks).agg(*aggs)
    items = []
    for a, b, k in names:
        sa, sb = F.col(f"{k}_sa"), F.col(f"{k}_sb")
        r = F.when((F.col(f"{k}_n") >= 2) & (sa > 0) & (sb > 0),
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"{k}_c") / (sa * sb))))
        items.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r"),
                              F.col(f"{k}_n").cast("long").alias("pairs")))
    return one.select(*ks, F.explode(F.array(*items)).alias("p")).select(*ks, "p.*")


def correlation_matrix(df: DataFrame, columns: list[str], keys=()) -> DataFrame:
    """(keys.., x, y, r, pairs) for every ordered pair, r rounded to 6 decimals."""
    ks = _k(keys)
    pairs = correlation_pairs(df, columns, keys).withColumn("r", F.round("r", 6))
    mirror = pairs.where(F.col("x") != F.col("y")).select(
        *ks, F.col("y").alias("x"), F.col("x").alias("y"), "r", "pairs")
    return pairs.unionByName(mirror)


def box_summary(df: DataFrame, group: Column, metric: Column, keys=()) -> DataFrame:
    """(keys.., grp, count, min, q1, median, q3, max) per group with >= 2 values.

    Values are first counted per (group, value); exact quartiles then come
    from range-partitioned running counts, so a large group is spread over
    many tasks.
    """
    ks = _k(keys)
    rows = df.select(*ks, group.cast("string").alias("grp"), metric.cast("double").alias("x")).where(
        F.col("grp").isNotNull() & num_present(F.col("x")))
    weighted = rows.groupBy(*ks, "grp", "x").agg(F.count(F.lit(1)).alias("w"))
    s = weighted.groupBy(*ks, "grp").agg(F.sum("w").alias("count"), F.min("x").alias("min"), F.max("x").alias("max"))
    s = s.where(F.col("count") >= 2)
    q = O.exact_quantiles(weighted.join(s.select(*ks, "grp"), ks + ["grp"], "left_semi"), ks + ["grp"], "x", "w",
                          [0.25, 0.5, 0.75], ["q1", "median", "q3"], distinct=True)
    return s.join(q, ks + ["grp"]).select(
        *ks, "grp", F.col("count").cast("long"), F.round("min", 6).alias("min"),
        F.round("q1", 6).alias("q1"), F.round("median", 6).alias("median"),
        F.round("q3", 6).alias("q3"), F.round("max", 6).alias("max"))


def stacked_sums(df: DataFrame, primary: Column, secondary: Column, metric: Column,
                 n: int = TOP_N, keys=()) -> DataFrame:
    """(keys.., p, p_rank, s, value) for the n largest primaries.

    Every present secondary value appears under each kept primary (0 where
    the pair has no rows): the kept primaries (at most n per key) are paired
    with the key's secondary values (a small vocabulary) and the pair sums
    joined in.
    """
    ks = _k(keys)
    rows = df.select(*ks, primary.cast("string").alias("p"), secondary.cast("string").alias("s"),
                     metric.cast("double").alias("m")).where(
        F.col("p").isNotNull() & F.col("s").isNotNull() & num_present(F.col("m")))
    pair = rows.groupBy(*ks, "p", "s").agg(F.sum("m").alias("v"))
    totals = pair.groupBy(*ks, "p").agg(F.sum("v").alias("t"))
    kept = _top_rows(totals, keys, [F.col("t").desc(), F.col("p")], n, "p_rank").select(*ks, "p", "p_rank")
    vocab = pair.select(*ks, "s").distinct()
    # Every kept primary (at most n, broadcast) against every secondary value: the output itself.
    grid = kept.join(vocab, ks, "inner") if ks else vocab.crossJoin(F.broadcast(kept))
    return (grid.join(pair, ks + ["p", "s"], "left")
                .select(*ks, "p", F.col("p_rank").cast("int"), "s", F.coalesce("v", F.lit(0.0)).alias("value")))
