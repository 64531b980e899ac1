"""Shortest paths from given nodes of a directed graph, counted in edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.storage import run_folder


def fewest_steps(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """(node, steps): every node that a path from ``starts`` (node) leads to, and the fewest edges of one.

    ``edges`` has source and target.  Every round follows the edges of the nodes found last, and stores the new
    ones in a folder of their own, so a round reads earlier rounds instead of repeating them.
    There is one round for each step of the longest of these paths.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "reach")
    schema = f"node {starts.schema['node'].dataType.simpleString()}, steps int"
    starts.select("node").distinct().write.parquet(f"{folder}/steps=0")
    steps = 0
    while True:
        found = spark.read.schema(schema).parquet(folder)
        last = found.filter(F.col("steps") == steps).select(F.col("node").alias("source"))
        if last.isEmpty():
            return found
        steps += 1
        (edges.join(last, "source").select(F.col("target").alias("node")).distinct()
         .join(found, "node", "left_anti").write.parquet(f"{folder}/steps={steps}"))
