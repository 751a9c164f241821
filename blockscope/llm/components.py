"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest id around them: the larger ones (large star) or the smaller ones."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = around.join(low, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component named by its smallest node.

    Each step is a grouped minimum and a join, so no component is gathered anywhere; the number of steps grows with
    the logarithm of the longest chain.  Links with a null end and links from a node to itself say nothing.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        links = stored(_star(_star(links, large=True).distinct(), large=False).where("a > b").distinct(), "links")
