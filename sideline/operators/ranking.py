"""Exact global row positions without a single-task window.

``Window.orderBy(...)`` with no partition key pulls every row into one task.
Instead the rows are range-partitioned and sorted within partitions; each
row's index inside its partition comes from ``monotonically_increasing_id``
(whose low 33 bits count rows within the partition), and a per-partition
offset (one row per partition, so its size is bounded by the partition
count) turns it into a global 0-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.storage import cut_lineage

_LOCAL_MASK = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column | str], name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based position ``name`` in ``order`` (ties in arbitrary order).

    The ranged copy is checkpointed so that both passes see the same
    partition boundaries, and a lost executor recomputes from that copy.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is a window over at most n rows.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")
