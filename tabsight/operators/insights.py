"""Insight families: rule-based, evidence-backed findings.

Each family is a small aggregate over the columns it concerns followed by a
CASE for severity/confidence and a filter for its gate.  Numeric families
share one value-frequency table per table: (metric, value, count), from
which counts, distinct values, exact quartiles, moments and zero shares
follow without touching the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.operators import charts as K
from tabsight.operators import ordered as O

# Family thresholds.
TREND_MIN_CHANGE = 10
TOP_SHARE_MIN = 35
CONCENTRATION_SHARE = 60
SEGMENT_RATIO_MIN = 2
OUTLIER_PCT_MIN = 2
CORRELATION_MIN = 0.65
SKEW_MIN = 1.25
CV_MIN = 1.5
ZERO_SHARE_MIN = 30


def _k(keys) -> list[str]:
    return list(keys or [])


def _name(scope, keys):
    """table_name column: the literal table name, or the first grouping key."""
    ks = _k(keys)
    return F.col(ks[0]).alias("table_name") if ks else F.lit(scope).alias("table_name")


def conf(expr: Column) -> Column:
    """Confidence clamped to [0, 1] and rounded to 2 decimals."""
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), expr)), 2)


def pct(num: Column, den: Column) -> Column:
    return F.when(den <= 0, F.lit(0.0)).otherwise(F.round(num.cast("double") / den * 100.0, 2))


def trend(df: DataFrame, scope: str, day: Column, metric: str, keys=()) -> DataFrame:
    """First vs last day total of a metric; a row when |change| >= 10 %."""
    ks = _k(keys)
    daily = K.daily_totals(df, day, F.col(f"`{metric}`"), keys=ks)
    s = daily.groupBy(*ks).agg(F.count(F.lit(1)).alias("days"),
                  F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                  F.min_by("total", "day").alias("first_value"), F.max_by("total", "day").alias("last_value"),
                  F.sum("row_count").alias("rows_affected"))
    change = F.round((F.col("last_value") - F.col("first_value")) / F.abs(F.col("first_value")) * 100, 2)
    s = s.where((F.col("days") >= 2) & (F.col("first_value") != 0)).withColumn("change_pct", change)
    s = s.where(F.abs(F.col("change_pct")) >= TREND_MIN_CHANGE)
    a = F.abs(F.col("change_pct"))
    return s.select(_name(scope, ks), F.lit(metric).alias("metric"), "first_day", "last_day",
                    "first_value", "last_value", "change_pct", F.col("rows_affected").cast("long"),
                    F.when(a >= 25, "medium").otherwise("low").alias("severity"),
                    conf(F.least(F.lit(0.92), 0.70 + F.least(a, F.lit(100.0)) / 300)).alias("confidence"))


def _group_values(df, dimension, metric, how, keys=()):
    ks = _k(keys)
    rows = df.select(*ks, F.col(f"`{dimension}`").cast("string").alias("grp"),
                     F.col(f"`{metric}`").cast("double").alias("m")).where(
        F.col("grp").isNotNull() & K.num_present(F.col("m")))
    return rows.groupBy(*ks, "grp").agg(how(F.col("m")).alias("v"), F.count(F.lit(1)).alias("c"))


def top_category(df: DataFrame, scope: str, dimension: str, metric: str, keys=()) -> DataFrame:
    """Largest group share of a metric; top_category or concentration."""
    ks = _k(keys)
    g = _group_values(df, dimension, metric, F.sum, ks)
    s = g.groupBy(*ks).agg(F.count(F.lit(1)).alias("groups"), F.sum("v").alias("total"),
                           F.min_by("grp", F.struct(-F.col("v"), F.col("grp"))).alias("top_value"),
                           F.max("v").alias("top_sum"))
    nonnull = df.where(F.col(f"`{dimension}`").isNotNull()).groupBy(*ks).agg(
        F.count(F.lit(1)).alias("rows_affected"))
    s = s.where((F.col("groups") >= 2) & (F.col("total") != 0)).withColumn(
        "share_pct", F.round(F.col("top_sum") / F.col("total") * 100, 2)).where(
        F.col("share_pct") >= TOP_SHARE_MIN)
    # Without keys the row count is a single row.
    s = s.join(nonnull, ks) if ks else s.crossJoin(nonnull)
    high = F.col("share_pct") >= CONCENTRATION_SHARE
    return s.select(_name(scope, ks), F.lit(dimension).alias("dimension"),
                    F.lit(metric).alias("metric"), "top_value", "top_sum", "total", "share_pct",
                    F.when(high, "concentration").otherwise("top_category").alias("insight_type"),
                    F.col("rows_affected").cast("long"),
                    F.when(high, "high").otherwise("medium").alias("severity"),
                    conf(F.least(F.lit(0.93), 0.68 + F.col("share_pct") / 250)).alias("confidence"))


def segment_ratio(df: DataFrame, scope: str, dimension: str, metric: str, keys=()) -> DataFrame:
    """Highest vs lowest group mean; a row when the ratio is >= 2."""
    ks = _k(keys)
    g = _group_values(df, dimension, metric, F.avg, ks)
    s = g.groupBy(*ks).agg(F.count(F.lit(1)).alias("groups"), F.sum("c").alias("rows_affected"),
              F.min_by("grp", F.struct(-F.col("v"), F.col("grp"))).alias("highest"),
              F.max("v").alias("highest_mean"),
              F.min_by("grp", F.struct(F.col("v"), F.col("grp"))).alias("lowest"),
              F.min("v").alias("lowest_mean"))
    s = s.where((F.col("groups") >= 2) & (F.col("lowest_mean") > 0)).withColumn(
        "ratio", F.round(F.col("highest_mean") / F.col("lowest_mean"), 2)).where(
        F.col("ratio") >= SEGMENT_RATIO_MIN)
    return s.select(_name(scope, ks), F.lit(dimension).alias("dimension"),
                    F.lit(metric).alias("metric"), "highest", "highest_mean", "lowest", "lowest_mean", "ratio",
                    F.col("rows_affected").cast("long"),
                    F.when(F.col("ratio") >= 4, "high").otherwise("medium").alias("severity"),
                    conf(F.least(F.lit(0.90), 0.68 + F.least(F.col("ratio"), F.lit(5.0)) / 20)).alias("confidence"))


def metric_frequencies(df: DataFrame, metrics: list[str], keys=()) -> DataFrame:
    """(keys.., pos, column_name, x, w): occurrences of each present value of each metric."""
    ks = _k(keys)
    items = [F.struct(F.lit(i).alias("pos"), F.lit(m).alias("column_name"),
                      F.col(f"`{m}`").cast("double").alias("x")) for i, m in enumerate(metrics)]
    cells = df.select(*ks, F.explode(F.array(*items)).alias("c")).select(*ks, "c.*").where(
        K.num_present(F.col("x")))
    return cells.groupBy(*ks, "pos", "column_name", "x").agg(F.count(F.lit(1)).alias("w"))


def metric_shapes(freq: DataFrame, keys=(), quartiles: bool = True) -> DataFrame:
    """Per metric: n, distinct, mean, std, G1 skew, zero count and (optionally) q1, median, q3."""
    ks = _k(keys)
    base = freq.groupBy(*ks, "pos", "column_name").agg(
        F.sum("w").alias("n"), F.count(F.lit(1)).alias("distinct"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.sum(F.when(F.col("x") == 0, F.col("w")).otherwise(0)).alias("zero_count"))
    if quartiles:
        quart = O.exact_quantiles(freq.select(*ks, "pos", "x", "w"), ks + ["pos"], "x", "w", [0.25, 0.5, 0.75],
                                  ["q1", "median", "q3"], distinct=True)
    else:
        quart = base.select(*ks, "pos", *[F.lit(None).cast("double").alias(c) for c in ("q1", "median", "q3")])
    d = F.col("x") - F.col("mean")
    mom = (freq.join(base.select(*ks, "pos", "mean", "n"), ks + ["pos"])
               .groupBy(*ks, "pos").agg((F.sum(F.col("w") * d * d) / F.first("n")).alias("m2"),
                                        (F.sum(F.col("w") * d * d * d) / F.first("n")).alias("m3")))
    s = base.join(mom, ks + ["pos"]).join(quart, ks + ["pos"], "left")
    m2 = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.col("m2"))
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (m2 > 0), F.col("m3") / F.pow(m2, 1.5) * F.sqrt(n * (n - 1)) / (n - 2))
    return s.select(*ks, "pos", "column_name", "n", "distinct", "mean", F.sqrt(m2).alias("std"), skew.alias("skew"),
                    "q1", "median", "q3", "zero_count")


def iqr_outliers(df: DataFrame, scope: str, metrics: list[str], shapes: DataFrame | None = None,
                 freq: DataFrame | None = None, keys=()) -> DataFrame:
    """Values outside Q1 - 1.5 IQR .. Q3 + 1.5 IQR per metric (n >= 8, 4 distinct, IQR > 0)."""
    ks = _k(keys)
    freq = freq if freq is not None else metric_frequencies(df, metrics, ks)
    shapes = shapes if shapes is not None else metric_shapes(freq, ks)
    fences = (shapes.where((F.col("n") >= 8) & (F.col("distinct") >= 4) & (F.col("q3") > F.col("q1")))
                    .withColumn("lower", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
                    .withColumn("upper", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    out = (freq.join(fences.select(*ks, "pos", "lower", "upper"), ks + ["pos"])
               .groupBy(*ks, "pos").agg(F.sum(F.when((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper")),
                                                     F.col("w")).otherwise(0)).alias("outliers")))
    r = fences.join(out, ks + ["pos"]).withColumn("outlier_pct", pct(F.col("outliers"), F.col("n")))
    flagged = (F.col("outliers") > 0) & (F.col("outlier_pct") >= OUTLIER_PCT_MIN)
    return r.select(_name(scope, ks), "column_name", F.col("n").cast("long"), "q1", "q3",
                    "lower", "upper", F.col("outliers").cast("long"), "outlier_pct", flagged.alias("flagged"),
                    F.when(flagged, F.when(F.col("outlier_pct") < 10, "medium").otherwise("high")).alias("severity"),
                    F.when(flagged, conf(F.least(F.lit(0.92), 0.70 + F.col("outlier_pct") / 100))).alias("confidence"),
                    "pos")


def distribution_flags(df: DataFrame, scope: str, metrics: list[str], shapes: DataFrame | None = None,
                       keys=()) -> DataFrame:
    """First of: |G1| >= 1.25 (skew), CV >= 1.5, zero share >= 30 %."""
    ks = _k(keys)
    shapes = shapes if shapes is not None else metric_shapes(metric_frequencies(df, metrics, ks), ks, quartiles=False)
    s = shapes.where((F.col("n") >= 8) & (F.col("distinct") >= 4))
    cv = F.abs(F.col("std") / F.col("mean"))
    zero = pct(F.col("zero_count"), F.col("n"))
    is_skew = F.abs(F.col("skew")) >= SKEW_MIN
    is_cv = ~is_skew & (F.col("mean") != 0) & (cv >= CV_MIN)
    is_zero = ~is_skew & ~F.coalesce(is_cv, F.lit(False)) & (100 * F.col("zero_count") >= ZERO_SHARE_MIN * F.col("n"))
    is_skew = F.coalesce(is_skew, F.lit(False))
    is_cv = F.coalesce(is_cv, F.lit(False))
    kind = F.when(is_skew, "skew").when(is_cv, "coefficient_of_variation").when(is_zero, "zero_share")
    value = F.when(is_skew, F.col("skew")).when(is_cv, cv).when(is_zero, zero)
    confidence = (F.when(is_skew, F.least(F.lit(0.88), 0.62 + F.least(F.abs(F.col("skew")), F.lit(4.0)) / 10))
                  .when(is_cv, F.least(F.lit(0.86), 0.60 + F.least(cv, F.lit(3.0)) / 10))
                  .when(is_zero, F.least(F.lit(0.85), 0.58 + zero / 200)))
    r = s.select(_name(scope, ks), "column_name", kind.alias("kind"),
                 F.round(value, 2).alias("value"),
                 F.when(is_zero, "low").otherwise("medium").alias("severity"),
                 conf(confidence).alias("confidence"), "pos", "n", "zero_count")
    return r.where(F.col("kind").isNotNull())


def strongest_pairs(df: DataFrame, scope: str, metrics: list[str], keys=()) -> DataFrame:
    """Strongest positive (r >= 0.65) and negative (r <= -0.65) metric pair."""
    ks = _k(keys)
    pos = {m: i for i, m in enumerate(metrics)}
    pairs = K.correlation_pairs(df, metrics, ks).where(F.col("x") != F.col("y"))
    idx = F.create_map(*[x for m, i in pos.items() for x in (F.lit(m), F.lit(i))])
    pairs = pairs.withColumn("ia", idx[F.col("x")]).withColumn("ib", idx[F.col("y")])
    pick = pairs.groupBy(*ks).agg(
        F.min_by(F.struct("x", "y", "r", "pairs"),
                 F.when(F.col("r") >= CORRELATION_MIN, F.struct(-F.col("r"), F.col("ia"), F.col("ib")))).alias("positive"),
        F.min_by(F.struct("x", "y", "r", "pairs"),
                 F.when(F.col("r") <= -CORRELATION_MIN, F.struct(F.col("r"), F.col("ia"), F.col("ib")))).alias("negative"))
    rows = pick.select(*ks, F.explode(F.array(
        F.struct(F.lit("positive").alias("direction"), F.col("positive").alias("p")),
        F.struct(F.lit("negative").alias("direction"), F.col("negative").alias("p")))).alias("d")).where(
        F.col("d.p").isNotNull())
    a = F.abs(F.col("d.p.r"))
    return rows.select(_name(scope, ks), F.col("d.direction").alias("direction"),
                       F.col("d.p.x").alias("column_a"), F.col("d.p.y").alias("column_b"),
                       F.round(F.col("d.p.r"), 2).alias("r"), F.col("d.p.pairs").cast("long").alias("pairs"),
                       F.when(a >= 0.85, "high").otherwise("medium").alias("severity"),
                       conf(F.least(F.lit(0.94), 0.60 + 0.35 * a)).alias("confidence"),
                       F.col("d.p.r").alias("r_exact"))


def quality_findings(roles: DataFrame, quality: DataFrame) -> DataFrame:
    """Data-quality findings per scope from the profile tables.

    roles: per-column profile rows (scope, ordinal, column_name, role, missing_pct)
    quality: per-scope (scope, duplicate_rows, duplicate_pct, quality_score, warning_count)
    """
    w = Window.partitionBy("scope").orderBy(F.col("missing_pct").desc(), F.col("ordinal"))
    worst = (roles.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                  .select("scope", F.col("column_name").alias("worst_col"), F.col("missing_pct").alias("worst_pct"),
                          F.col("missing_count").alias("worst_missing")))
    analytic = roles.where(F.col("role").isin("metric", "datetime", "dimension"))
    worst_a = (analytic.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                       .select("scope", F.col("column_name").alias("worst_a_col"),
                               F.col("missing_pct").alias("worst_a_pct"),
                               F.col("missing_count").alias("worst_a_missing")))
    q = quality.join(worst, "scope", "left").join(worst_a, "scope", "left")
    dp, wp, sp, ap = F.col("duplicate_pct"), F.col("worst_pct"), F.col("quality_score"), F.col("worst_a_pct")
    def finding(cond, itype, metric, column, value, severity, confidence, rows):
        return F.when(cond, F.struct(
            F.lit(itype).alias("insight_type"), F.lit(metric).alias("metric"),
            column.cast("string").alias("column_name"), value.cast("double").alias("value"),
            severity.alias("severity"), confidence.alias("confidence"),
            rows.cast("long").alias("rows_affected")))

    none = F.lit(None)
    items = F.array(
        finding(F.col("duplicate_rows") > 0, "dataset_quality", "duplicate_row_count", none, dp,
                F.when(dp >= 10, "high").otherwise("medium"), conf(F.least(F.lit(0.95), 0.72 + dp / 100)),
                F.col("duplicate_rows")),
        finding(wp >= 30, "dataset_quality", "missing_percentage", F.col("worst_col"), wp,
                F.when(wp >= 60, "high").otherwise("medium"), conf(F.least(F.lit(0.95), 0.70 + wp / 200)),
                F.col("worst_missing")),
        finding((sp < 75) & (F.col("warning_count") > 0), "dataset_quality", "quality_score", none, sp,
                F.when(sp >= 50, "medium").otherwise("high"), F.lit(0.78), F.col("warning_count")),
        finding(ap >= 10, "missing_data_risk", "missing_count", F.col("worst_a_col"), ap,
                F.when(ap >= 30, "high").otherwise("medium"), conf(F.least(F.lit(0.90), 0.65 + ap / 150)),
                F.col("worst_a_missing")))
    return q.select("scope", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("i")).select(
        "scope", "i.*")
