"""Connected components of a graph of links, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked id the smallest id of its component: columns ``id`` and ``component_id``.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    links to itself don't matter.  Each pass re-hangs the neighbours of every
    node under the smallest node next to it, first the larger neighbours, then
    the smaller ones, until only stars are left.  A pass shuffles pairs of ids
    and aggregates them before the shuffle; a hub's neighbours never have to
    meet in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), "v").alias("m"))
        larger = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        smaller = larger.join(larger.groupBy("v").agg(F.min("u").alias("m")), "v")
        hung = smaller.select(F.col("u").alias("v"), F.col("m").alias("u")).union(smaller.select("v", F.col("m").alias("u")))
        links = stored(hung.where("u < v").distinct(), "links")
        tops = links.select(F.col("u").alias("v")).distinct()
        if links.groupBy("v").count().where("count > 1").isEmpty() and links.join(tops, "v", "left_semi").isEmpty():
            own = tops.select(F.col("v").alias("id"), F.col("v").alias("component_id"))
            return links.select(F.col("v").alias("id"), F.col("u").alias("component_id")).union(own)
