"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Alternating star contraction: each node hands its larger neighbours, then its
    smaller ones, over to the smallest node it knows, until every component is one
    star. Rounds grow with the logarithm of a component's diameter. Links with a
    null end and links of a node to itself are ignored.
    """
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stored(stars, "links"), None
    while True:
        after = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = after
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        handed = larger.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(handed.union(least).distinct(), "links")
