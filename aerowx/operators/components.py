"""Connected components of a graph of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.sources.worktable import written

# A node's links are dealt to so many tasks, so that a hub can't fill one.
SPREAD = 8


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to each link (a, b) the smallest of a and all that a links to."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(
        F.col("a").alias("node"),
        F.least("a", "least").alias("least"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
    )
    dealt = links.withColumn("at", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int"))
    return dealt.join(least, (dealt.a == least.node) & (dealt.at == least.part)).select("a", "b", "least")


def _all_stars(links: DataFrame) -> bool:
    """Whether each node either has one smaller neighbour and no larger one, or
    only larger ones."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("below")), F.struct(F.col("b").alias("node"), F.lit(0).alias("below")))
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return nodes.where("below > 1 or (below = 1 and least = 0)").isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach.

    Returns (node, component) for every node with a link to another one, its
    component's smallest node included. Each round hangs all larger neighbours of a node, and
    then all smaller ones, below the smallest node near it, until every
    component is a star; this takes about as many rounds as the logarithm of
    the longest path, and never holds a component in one place.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_smallest(large)
        small = small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = written(small.where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
