"""Charts, findings and reports for every stored dataset in one pass.

Each dataset's candidate columns are chosen from its column profile as
data: a small "slot" table maps (dataset, column) to roles such as the
first metric (m0), the second dimension (d1) or the first date (t0).  Each
record picks the values of its slotted columns into one analysis row, where
it lies, and the keyed chart and insight operators then run grouped by
dataset, so no dataset is processed on its own and none is gathered into a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions import dates as D
from tabsight.functions import values as V
from tabsight.operators import charts as K
from tabsight.operators import insights as I
from tabsight.operators.cells import union_all
from tabsight.operators.joins import lookup_join
from tabsight.session import staged, union_materialized
from tabsight.operators.wording import EXPLANATION, RECOMMENDATION
from tabsight.operators.recommend import DATA_SCHEMA, chart_point, compared, points_in_order, varies

KEYS = ["scope"]
METRIC_SLOTS = [f"m{i}" for i in range(8)]
# Metrics whose outliers and distribution are looked at.
METRIC_SLOTS_SHAPED = [f"m{i}_num" for i in range(4)]
DIMENSION_SLOTS = ["d0", "d1", "box", "sp", "ss"]
SLOTS = ["t0"] + METRIC_SLOTS + DIMENSION_SLOTS
CHART_KEY = "struct<chart_type:string,x:string,y:string,grp:string>"


def dataset_slots(roles: DataFrame, candidates: DataFrame) -> DataFrame:
    """(scope, slot, ordinal, column_name, fmt): the analytic role of each chosen column."""
    info = roles.select("scope", "ordinal", "unique_count", F.col("date_format").alias("fmt"))
    c = candidates.join(info, ["scope", "ordinal"])
    metric = c.where((F.col("kind") == "metric") & (F.col("rank") <= len(METRIC_SLOTS))).withColumn(
        "slot", F.concat(F.lit("m"), (F.col("rank") - 1).cast("string")))
    dims = c.where((F.col("kind") == "dimension") & (F.col("rank") <= 2)).withColumn(
        "slot", F.concat(F.lit("d"), (F.col("rank") - 1).cast("string")))
    t0 = c.where((F.col("kind") == "datetime") & (F.col("rank") == 1)).withColumn("slot", F.lit("t0"))
    alld = c.where(F.col("kind") == "dimension")

    def first_dim(lo, hi, name, exclude=None):
        d = alld.where(F.col("unique_count").between(lo, hi))
        if exclude is not None:
            d = d.join(exclude.select("scope", F.col("ordinal").alias("_x")), "scope", "left").where(
                F.col("_x").isNull() | (F.col("ordinal") != F.col("_x"))).drop("_x")
        w = Window.partitionBy("scope").orderBy("rank")
        return d.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r").withColumn(
            "slot", F.lit(name))
    sp = first_dim(2, 8, "sp")
    parts = [metric, dims, t0, first_dim(2, 10, "box"), sp, first_dim(2, 6, "ss", exclude=sp)]
    return union_all([p.select("scope", "slot", "ordinal", "column_name", "fmt") for p in parts])


def slot_names(slots: DataFrame) -> DataFrame:
    """(scope, t0, m0.., d0, d1, box, sp, ss): column name in each slot (null when empty)."""
    return slots.groupBy("scope").pivot("slot", SLOTS).agg(F.first("column_name"))


def analysis_rows(decoded: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per stored record of each dataset with slots: ``t0_day``, metrics as {slot}_num, dimensions as {slot}_txt."""
    places = slots.groupBy(F.col("scope").alias("dataset_id")).agg(
        *(F.max(F.when(F.col("slot") == s, F.col("ordinal"))).alias(s) for s in SLOTS),
        F.coalesce(F.max(F.when(F.col("slot") == "t0", F.col("fmt"))), F.lit(D.ISO_DAY)).alias("fmt"))
    rows = lookup_join(decoded.select("dataset_id", "row_index", "cells"), places, ["dataset_id"])

    def text(slot):
        at = F.array_position(F.col("cells.position"), F.col(slot)).cast("int")
        return F.get("cells.value", at - 1)
    # Metrics and the date are trimmed once here, as each parser looks at its text twice.
    texts = rows.select(F.col("dataset_id").alias("scope"), "row_index", "fmt",
                        *(V.trimmed(text(s)).alias(s) for s in ["t0", *METRIC_SLOTS]), *(text(s).alias(f"{s}_txt") for s in DIMENSION_SLOTS))
    day = F.to_date(D.parse_dynamic(F.col("t0"), F.col("fmt")))
    return texts.select("scope", "row_index", day.alias("t0_day"), *(V.parse_number_text(F.col(s)).alias(f"{s}_num") for s in METRIC_SLOTS),
                        *(f"{s}_txt" for s in DIMENSION_SLOTS))


def _label(col: Column) -> Column:
    return F.initcap(F.regexp_replace(col, "_", " "))


def _spec(rows: DataFrame, names: DataFrame, ctype: str, priority: int, seq: int, x: Column, y: Column,
          grp: Column, title: Column, data: Column, ok: Column, order: list[str]) -> DataFrame:
    agg = rows.groupBy(*KEYS).agg(points_in_order(data, order).alias("data"), F.count(F.lit(1)).alias("point_count"),
                                  F.coalesce(F.bool_and(ok), F.lit(False)).alias("ok"))
    a = agg.join(names, KEYS)
    key = F.concat_ws(":", F.col("scope"), F.lit(ctype), F.coalesce(x, F.lit("")), F.coalesce(y, F.lit("")),
                      F.coalesce(grp, F.lit("")))
    return a.select(F.col("scope").alias("table_name"),
                    F.concat(F.lit("chart_"), F.substring(F.sha1(key), 1, 16)).alias("chart_id"),
                    F.lit(ctype).alias("chart_type"), title.alias("title"), x.cast("string").alias("x_column"),
                    y.cast("string").alias("y_column"), grp.cast("string").alias("group_by"),
                    F.lit(priority).alias("priority"), F.lit(seq).alias("seq"),
                    F.col("data").cast(DATA_SCHEMA).alias("data"), "point_count", "ok")


def rows_without_metric(wide: DataFrame, names: DataFrame) -> DataFrame:
    """Records of datasets that have no metric; their charts and shares count rows."""
    return lookup_join(wide, names.where(F.col("m0").isNull()).select(*KEYS), KEYS, "left_semi")


def chart_specs(wide: DataFrame, names: DataFrame) -> DataFrame:
    """Candidate chart specs of every dataset (before ranking)."""
    n = F.col
    whole = Window.partitionBy(*KEYS)
    specs = []
    rows = K.daily_totals(wide, n("t0_day"), n("m0_num"), keys=KEYS)
    specs.append(_spec(rows, names, "line", 1, 1, n("t0"), n("m0"), F.lit(None), F.concat(_label(n("m0")), F.lit(" by day")),
                       chart_point(label=F.date_format("day", "yyyy-MM-dd"), value=n("total")), n("kept"), ["day"]))
    unmeasured = rows_without_metric(wide, names)
    measure = F.coalesce(_label(n("m0")), F.lit("Rows"))
    for i in range(2):
        counts = K.top_counts(unmeasured, n(f"d{i}_txt"), keys=KEYS).select(
            *KEYS, "rank", F.col("label").alias("category"), F.col("row_count").cast("double").alias("value"),
            F.lit(False).alias("is_other"))
        bars = K.top_n_with_other(wide, n(f"d{i}_txt"), n("m0_num"), keys=KEYS).unionByName(counts)
        bars = bars.withColumn("_vary", F.max("value").over(whole) > F.min("value").over(whole))
        specs.append(_spec(bars, names, "bar", 2 + i, 2 + i, n(f"d{i}"), n("m0"), F.lit(None),
                           F.concat(measure, F.lit(" by "), _label(n(f"d{i}"))),
                           chart_point(label=n("category"), value=n("value")), n("_vary"), ["rank"]))
        conc = K.concentration(bars, keys=KEYS).select(*KEYS, "passes")
        specs.append(_spec(bars.join(conc, KEYS), names, "horizontal_bar", 4, 10 + i, n(f"d{i}"), n("m0"),
                           F.lit("concentration"),
                           F.concat(F.lit("Concentration of "), measure, F.lit(" by "), _label(n(f"d{i}"))),
                           chart_point(label=n("category"), value=n("value")), n("passes"), ["rank"]))
    for i in range(2):
        h = K.histogram(wide, n(f"m{i}_num"), keys=KEYS)
        h = h.withColumn("_ok", (F.count(F.lit(1)).over(whole) >= 2) & (F.max("count").over(whole) > F.min("count").over(whole)))
        specs.append(_spec(h, names, "histogram", 5, 20 + i, n(f"m{i}"), F.lit(None), F.lit(None),
                           F.concat(F.lit("Distribution of "), _label(n(f"m{i}"))),
                           chart_point(label=n("bin_index").cast("string"), x=n("lower"), y=n("upper"), value=n("count")),
                           n("_ok"), ["bin_index"]))
    sc = K.scatter_points(wide, n("m0_num"), n("m1_num"), [n("row_index")], keys=KEYS)
    specs.append(_spec(sc, names, "scatter", 6, 30, n("m0"), n("m1"), F.lit(None),
                       F.concat(_label(n("m0")), F.lit(" vs "), _label(n("m1"))), chart_point(x=n("x"), y=n("y")), F.lit(True),
                       ["point_index"]))
    cm = K.correlation_matrix(wide, [f"m{i}_num" for i in range(6)], keys=KEYS).where(F.col("pairs") > 0)
    cm = (cm.withColumn("row", n("x")).withColumn("column", n("y")).join(names, KEYS).withColumn("x", _slot_name(n("x"))).withColumn("y", _slot_name(n("y")))
            .select(*KEYS, "row", "column", "x", "y", "r", "pairs"))
    cm = cm.withColumn("_ok", (F.count("r").over(whole) >= 9) & (F.max("pairs").over(whole) >= 3))
    specs.append(_spec(cm, names, "correlation_heatmap", 7, 40, F.lit("metric_x"), F.lit("metric_y"), F.lit(None),
                       F.lit("Correlation between metrics"),
                       chart_point(label=F.concat_ws(" / ", "x", "y"), value=n("r")), n("_ok"), ["row", "column"]))
    bx = K.box_summary(wide, n("box_txt"), n("m0_num"), keys=KEYS)
    bx = bx.withColumn("_ok", (F.count(F.lit(1)).over(whole) >= 2) & varies("min", "max", over=whole))
    specs.append(_spec(bx, names, "box_plot", 8, 50, n("box"), n("m0"), F.lit(None),
                       F.concat(_label(n("m0")), F.lit(" spread by "), _label(n("box"))),
                       chart_point(label=n("grp"), x=n("q1"), y=n("q3"), value=n("median"), low=n("min"), high=n("max"),
                             count=n("count")), n("_ok"), ["grp"]))
    st = K.stacked_sums(wide, n("sp_txt"), n("ss_txt"), n("m0_num"), keys=KEYS)
    st = st.withColumn("_vary", varies("value", over=whole))
    specs.append(_spec(st, names, "stacked_bar", 9, 60, n("sp"), n("m0"), n("ss"),
                       F.concat(_label(n("m0")), F.lit(" by "), _label(n("sp")), F.lit(" and "), _label(n("ss"))),
                       chart_point(label=n("p"), series=n("s"), value=n("value")), n("_vary"), ["p_rank", "s"]))
    return union_materialized(specs)


def _slot_name(col: Column) -> Column:
    """Real column name of a slot value column ('m0_num' -> the m0 column)."""
    expr = F.lit(None).cast("string")
    for sl in SLOTS:
        expr = F.when(col.isin(sl, f"{sl}_num", f"{sl}_txt", f"{sl}_day"), F.col(sl)).otherwise(expr)
    return expr


def outlier_fences(wide: DataFrame, names: DataFrame) -> DataFrame:
    """(dataset_id, column_name, lower, upper) of every metric that has enough outliers for a finding."""
    flagged = I.iqr_outliers(wide, None, METRIC_SLOTS_SHAPED, keys=KEYS).where("flagged")
    return flagged.join(names, F.col("table_name") == F.col("scope")).select(
        F.col("scope").alias("dataset_id"), _slot_name(F.col("column_name")).alias("column_name"), "lower", "upper")


def _unify(rows: DataFrame, names: DataFrame, seq: int, itype: Column, metric: Column, columns: Column,
           title: Column, summary: Column, value: Column, affected: Column, calc: Column, expl: str, rec: str,
           chart_keys: Column, sides: tuple = ()) -> DataFrame:
    r = rows.join(names, F.col("table_name") == F.col("scope")).drop("scope")
    return r.select("table_name", F.lit(seq).alias("seq"), itype.alias("insight_type"), metric.alias("metric"),
                    columns.alias("columns"), "severity", "confidence", title.alias("title"),
                    summary.alias("summary"), value.cast("double").alias("value"),
                    affected.cast("long").alias("rows_affected"), calc.alias("calculation"),
                    F.lit(expl).alias("explanation"), F.lit(rec).alias("recommendation"),
                    chart_keys.cast(f"array<{CHART_KEY}>").alias("chart_keys"), compared(*sides))


def _ck(t, x, y, g=None):
    def c(v):
        return (v if isinstance(v, Column) else F.lit(v)).cast("string")
    return F.struct(F.lit(t).alias("chart_type"), c(x).alias("x"), c(y).alias("y"), c(g).alias("grp"))


def insights(wide: DataFrame, names: DataFrame, roles: DataFrame, quality: DataFrame) -> DataFrame:
    """Every family's findings for every dataset, in one unified shape (before ranking)."""
    n = F.col
    none = F.array().cast(f"array<{CHART_KEY}>")
    parts = []
    q = I.quality_findings(roles, quality).withColumnRenamed("scope", "table_name")
    qt = (F.when(n("metric") == "duplicate_row_count", F.lit("Some rows occur more than once"))
           .when(n("metric") == "missing_percentage", F.concat(n("column_name"), F.lit(" is empty in many rows")))
           .when(n("metric") == "quality_score", F.lit("This table needs cleaning before use"))
           .otherwise(F.concat(n("column_name"), F.lit(" has gaps that affect charts and totals"))))
    parts.append(_unify(q, names, 1, n("insight_type"), n("metric"),
                        F.filter(F.array(n("column_name")), lambda c: c.isNotNull()), qt,
                        F.format_string("%s: %,.2f", n("metric"), n("value")), n("value"), n("rows_affected"),
                        F.concat(F.lit("profile "), n("metric")), EXPLANATION["quality"],
                        RECOMMENDATION["quality"], none))
    t = I.trend(wide, None, n("t0_day"), "m0_num", keys=KEYS)
    parts.append(_unify(t, names, 2, F.lit("trend"), F.lit("period_change_percentage"), F.array(n("t0"), n("m0")),
                        F.format_string("%s changed %,.2f%% from first to last day", _label(n("m0")), n("change_pct")),
                        F.format_string("%s moved from %,.2f to %,.2f.", _label(n("m0")), n("first_value"), n("last_value")),
                        n("change_pct"), n("rows_affected"),
                        F.format_string("sum(%s) per day of %s, last vs first day", n("m0"), n("t0")),
                        EXPLANATION["trend"],
                        RECOMMENDATION["trend"],
                        F.array(_ck("line", n("t0"), n("m0"))), (("first day", "first_value"), ("last day", "last_value"))))
    c = I.top_category(wide, None, "d0_txt", "m0_num", keys=KEYS)
    parts.append(_unify(c, names, 3, n("insight_type"), F.lit("top_category_share"), F.array(n("d0"), n("m0")),
                        F.format_string("%s holds %,.2f%% of %s", n("top_value"), n("share_pct"), _label(n("m0"))),
                        F.format_string("%s accounts for %,.2f%% of total %s.", n("top_value"), n("share_pct"),
                                        _label(n("m0"))),
                        n("share_pct"), n("rows_affected"), F.format_string("sum(%s) by %s / total", n("m0"), n("d0")),
                        EXPLANATION["share"],
                        RECOMMENDATION["share"],
                        F.array(_ck("bar", n("d0"), n("m0")), _ck("horizontal_bar", n("d0"), n("m0"), "concentration")), (("largest group", "top_sum"), ("all groups", "total"))))
    c = I.top_category(rows_without_metric(wide, names).withColumn("row_count", F.lit(1.0)), None, "d0_txt", "row_count", keys=KEYS)
    parts.append(_unify(c, names, 3, n("insight_type"), F.lit("top_category_share"), F.array(n("d0")),
                        F.format_string("%s holds %,.2f%% of rows", n("top_value"), n("share_pct")),
                        F.format_string("%s accounts for %,.2f%% of all rows.", n("top_value"), n("share_pct")),
                        n("share_pct"), n("rows_affected"), F.format_string("rows by %s / total", n("d0")),
                        EXPLANATION["share"], RECOMMENDATION["share"],
                        F.array(_ck("bar", n("d0"), None), _ck("horizontal_bar", n("d0"), None, "concentration")), (("largest group", "top_sum"), ("all groups", "total"))))
    g = I.segment_ratio(wide, None, "d0_txt", "m0_num", keys=KEYS)
    parts.append(_unify(g, names, 4, F.lit("segment_difference"), F.lit("highest_to_lowest_mean_ratio"),
                        F.array(n("d0"), n("m0")),
                        F.format_string("%s averages %,.2f times %s on %s", n("highest"), n("ratio"), n("lowest"),
                                        _label(n("m0"))),
                        F.format_string("Mean %s: %s %,.2f vs %s %,.2f.", _label(n("m0")), n("highest"), n("highest_mean"),
                                        n("lowest"), n("lowest_mean")),
                        n("ratio"), n("rows_affected"), F.format_string("mean(%s) by %s, highest / lowest", n("m0"), n("d0")),
                        EXPLANATION["segments"],
                        RECOMMENDATION["segments"],
                        F.array(_ck("box_plot", n("d0"), n("m0")), _ck("bar", n("d0"), n("m0"))), (("highest mean", "highest_mean"), ("lowest mean", "lowest_mean"))))
    metrics = METRIC_SLOTS_SHAPED
    # Written once: the shapes, quartiles and outliers each read them.
    freq = staged(I.metric_frequencies(wide, metrics, keys=KEYS), "metric_values")
    shapes = I.metric_shapes(freq, keys=KEYS)
    o = I.iqr_outliers(wide, None, metrics, shapes=shapes, freq=freq, keys=KEYS).where("flagged")
    o = o.withColumn("_r", F.row_number().over(Window.partitionBy("table_name").orderBy("pos"))).where(F.col("_r") <= 2)
    col = _slot_name(n("column_name"))
    parts.append(_unify(o, names, 5, F.lit("outlier"), F.lit("iqr_outlier_count"), F.array(col),
                        F.concat(col, F.lit(" has values far from the rest")),
                        F.format_string("%,d values (%,.2f%%) lie outside the usual range.", n("outliers"), n("outlier_pct")),
                        n("outliers"), n("outliers"),
                        F.concat(F.lit("values outside Q1 - 1.5*IQR .. Q3 + 1.5*IQR of "), col),
                        EXPLANATION["outlier"],
                        RECOMMENDATION["outlier"],
                        F.array(_ck("histogram", col, None))))
    d = I.distribution_flags(wide, None, metrics, shapes=shapes, keys=KEYS)
    d = d.withColumn("_r", F.row_number().over(Window.partitionBy("table_name").orderBy("pos"))).where(F.col("_r") <= 2)
    parts.append(_unify(d, names, 7, F.lit("distribution"), n("kind"), F.array(col),
                        F.concat(col, F.lit(" is spread unevenly ("), n("kind"), F.lit(")")),
                        F.format_string("%s of %s is %,.2f.", n("kind"), col, n("value")), n("value"), n("n"),
                        F.concat(n("kind"), F.lit("("), col, F.lit(")")),
                        EXPLANATION["distribution"],
                        RECOMMENDATION["distribution"], none))
    p = I.strongest_pairs(wide, None, [f"m{i}_num" for i in range(8)], keys=KEYS)
    a, b = _slot_name(n("column_a")), _slot_name(n("column_b"))
    parts.append(_unify(p, names, 6, F.lit("correlation"), F.lit("pearson_correlation"), F.array(a, b),
                        F.format_string("%s and %s move together (%s)", a, b, n("direction")),
                        F.format_string("Pearson r between %s and %s is %,.2f.", a, b, n("r")), n("r"), n("pairs"),
                        F.format_string("pearson_corr(%s, %s)", a, b),
                        EXPLANATION["correlation"],
                        RECOMMENDATION["correlation"],
                        F.array(_ck("scatter", a, b), _ck("scatter", b, a), _ck("correlation_heatmap", "metric_x", "metric_y"))))
    return union_materialized(parts)
