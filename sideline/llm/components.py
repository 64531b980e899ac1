"""Connected components of a large graph of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.tables import stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Each round hangs the larger neighbours of a node on its smallest one, then the
    smaller ones, until every link joins a node to the smallest of its component.  The
    rounds needed grow with the logarithm of the longest chain, and the table never grows.
    Every round is written to the shared folder.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"),
                                                 F.least("a", "b").alias("to")).distinct(), name)
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        # Large star: larger neighbours hang on the smallest of the node and its neighbours.
        large = (both.join(lowest, "node").filter("to > node")
                 .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct())
        # Small star: the node and its smaller neighbours hang on the smallest of them.
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                                           F.struct(F.col("to").alias("node"), F.col("low").alias("to"))))
                         .alias("e"))
                 .select("e.*").filter("node <> to").distinct())
        after = stored(small, name)
        # Done when no node has two parents and no parent has one of its own.
        unsettled = (after.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                     .select("node").unionByName(
                         after.select(F.col("to").alias("node")).join(after.select("node"), "node", "left_semi")))
        edges = after
        if unsettled.isEmpty():
            break
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
