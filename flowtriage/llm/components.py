"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtriage.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a and b); component: its smallest node.

    Large-star and small-star steps in turn hang each node's neighbours on their smallest
    one, until the links form stars. Each step is a combined minimum and a join, whose hot
    nodes adaptive execution splits.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("of"), F.least("a", "least").alias("least"))
        large = (both.join(least, F.col("a") == F.col("of")).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), "least")
        small = (large.join(least, F.col("a") == F.col("of"))
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
                 .select("l.*").filter("a > b").distinct())
        links = stored(small, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has either one link to a smaller node or links to larger ones only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter(F.col("up") + F.col("down") > 1).agg(F.count(F.lit(1))).first()[0] == 0
