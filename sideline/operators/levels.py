"""Distinct values of many columns: exact counts, and mergeable sketches that can be kept.

A column's sketch is exact up to ``2**SKETCH_BITS`` distinct values and then off by less than
one per cent on average.  Sketches of parts add up to that of the whole, so a table that grows by
seasons only ever needs the new season read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14


def level(column: str) -> Column:
    """A hash of the column's value that is NULL for NULL; 0.0 equals -0.0, and NaN is one value."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(F.col(column)))


def column_sketches(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., variable, filled, sketch): values that are not NULL and a sketch of the distinct ones, per column.

    One aggregate holds a sketch per column, and partial sketches are merged before the shuffle.
    """
    pairs = df.groupBy(*by).agg(*[F.struct(
        F.count(c).alias("filled"), F.theta_sketch_agg(level(c), SKETCH_BITS).alias("sketch")).alias(f"v{k}")
        for k, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"v{k}.filled").alias("filled"),
                              F.col(f"v{k}.sketch").alias("sketch")) for k, c in enumerate(columns)])
    return pairs.select(*by, F.inline(rows))


def sketched_levels(sketches: DataFrame, *keys: str) -> DataFrame:
    """(keys..., variable, filled, levels) from the sketches of all parts that share ``keys``."""
    return sketches.groupBy(*keys, "variable").agg(
        F.sum("filled").alias("filled"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias("levels"))


def keep_sketches(df: DataFrame, columns: Sequence[str], part: str, folder: str) -> None:
    """Stores the sketches of every ``part`` of ``df`` under ``folder``, in place of older ones of the same part.

    Other parts stay as they are, so ``df`` may hold only what is new or has changed.
    """
    (column_sketches(df, columns, [part]).repartition(1, part).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(folder))
