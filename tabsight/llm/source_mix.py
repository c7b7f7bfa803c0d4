"""Mixing sources to target weights, by weighted sampling without replacement over complete epochs.

Each document draws an exponential key, divided by its quality weight, so that
better documents tend to come first.  A source gives as many complete epochs as
fit its word budget, then the documents with the smallest keys until the budget
is met to the word.  Everything is a DataFrame expression: the running sums are
taken inside slices of the key's range and then over the sums of the slices, so
no source has to pass through one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 5_000


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1, by the share of characters that are letters or blanks; 0.1 for null and empty texts."""
    return 0.1 + 0.9 * F.coalesce(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")) / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


def slice_of(key: Column, rows: int) -> Column:
    """The slice of a key's range, which holds about ``SLICE_ROWS`` of all ``rows`` at most.

    A quality weight only shifts the logarithm of an exponential key, whose
    density is nowhere above 1 / e.  So slices of equal width in the logarithm
    are bounded whatever the weights are.
    """
    return F.floor(F.log2(F.greatest(key, F.lit(1e-300))) * max(1, math.ceil(rows / SLICE_ROWS * math.log(2) / math.e)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source its ``target``: a share of all words by weight, at most ``most`` times its own words.

    ``sizes`` has a row for each source, with ``source`` and ``source_size``.
    Sources take the weights in turn, by code point, null last.  What a source
    cannot take is shared anew among the others, until all fit.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = stored(sizes.select("source", "source_size", weight.alias("weight")), "sources")
    limit, full, level = most * F.col("source_size"), -1, 0.0
    while True:
        capped = limit <= level * F.col("weight")
        total, taken, open_weight, now = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if now == full or not open_weight:
            return sources.select("source", "source_size", F.when(capped, limit).otherwise(level * F.col("weight")).cast("double").alias("target"))
        full, level = now, (total - (taken or 0.0)) / open_weight


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0, quality: Column | None = None,
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """How often, and how far, the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (of its source, in words), ``taken``
    (words that the mix takes, repeats counted), ``epochs`` (times it is taken
    whole) and ``part`` (first words taken once more).  Only the document at a
    source's limit is taken in part.  Null and empty texts have size 0 and
    nothing is taken of them; null is a source of its own.  The same input and
    ``seed`` give the same mix.  There is one row for each document, also for those
    without an id or with the same one.  Columns named in ``carried`` come along,
    after ``doc_id``; others are ignored.
    """
    weight = text_quality(F.col("text")) if quality is None else quality
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    draw = (F.shiftrightunsigned(drawn, 11) + 0.5) / float(1 << 53)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    columns = ["doc_id", "source", size.alias("size"), (-F.log(draw) / weight).alias("key")]
    sized = stored(docs.select(*columns), "sizes")
    rows = sized.count()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
    sliced = sized.withColumn("slice", slice_of(F.col("key"), rows))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("n")).withColumn("ahead", F.coalesce(F.sum("n").over(before), F.lit(0)))
    slices = slices.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source")).select("s.source", "slice", "ahead", "source_size", "target", "epochs", "rest")
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    if carried:
        sliced = docs.select(*columns, F.struct(*carried).alias("carried")).withColumn("slice", slice_of(F.col("key"), rows))
    ranked = sliced.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("ahead") - F.col("inside")))
    return ranked.alias("d").join(slices.alias("s"), F.expr("d.source <=> s.source and d.slice = s.slice")).select(
        "doc_id", *(F.col("carried")[name].alias(name) for name in carried), "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).alias("taken"), F.col("epochs").cast("int").alias("epochs"), part.alias("part"))


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed 5 : 2 : 1, in turn."""
    return mixed_documents(read_table(spark, base_dir, "documents"))
