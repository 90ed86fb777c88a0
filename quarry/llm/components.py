"""Connected components of large graphs as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of undirected edges (a, b); the component is its smallest node.

    Each round links a node's larger neighbours, then its smaller ones, to the smallest neighbour, until all
    edges point to the smallest node of their component.  The number of rounds grows with the logarithm of the
    longest path.  The result of each round is checkpointed."""
    links = checkpointed(edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = (both.filter(F.col("to") > F.col("node")).join(lowest, "node")
                     .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node")
        following = checkpointed(small.filter("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                                      .unionByName(low.select("node", F.col("low").alias("to"))).distinct())
        # Every node has one link, and no link leads to a node that has one itself.
        many = following.count() != following.select("node").distinct().count()
        if not many and following.join(following.select(F.col("node").alias("to")), "to", "left_semi").isEmpty():
            return (following.unionByName(following.select(F.col("to").alias("node"), "to")).distinct()
                             .withColumnRenamed("to", "component"))
        links = following
