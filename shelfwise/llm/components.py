"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b``; a component is named by its smallest node.

    Each round hangs the neighbours of every node on their smallest common
    neighbour, first the larger ones, then the smaller ones, until nothing
    changes.  The number of rounds grows with the logarithm of the longest path.
    Nodes without a link to another node are left out.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = (joined.select("a", F.col("m").alias("b")).union(joined.where("b <> m").select("b", "m")).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state:
            break
        state = now
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
