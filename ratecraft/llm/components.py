"""Connected components of a graph whose edges are a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (a, b: bigint) can reach.

    Returns (node, component), with one row per node that has an edge to another
    node.  Nodes are hung below ever smaller neighbours in alternating steps
    until every component is a star around its smallest id.  Each step is a
    grouped minimum, which is summed up before it is shuffled, and a join, which
    adaptive execution splits for nodes with many edges.  Nothing but one
    checksum per step reaches Spark's driver.
    """
    pairs = materialize(_downward(edges.select("a", "b")).distinct())
    state = None
    while True:
        # Every node's larger neighbours move to the smallest node next to it...
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m"))
        least = least.select("a", F.least("a", "_m").alias("_m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        large = materialize(_downward(large).distinct())
        # ...and then its smaller neighbours do, the node included.
        root = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        pairs = materialize(
            _downward(small.unionByName(root.select("a", F.col("_m").alias("b")))).distinct()
        )
        seen = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if seen == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge from its larger to its smaller end; loops are dropped."""
    return edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
