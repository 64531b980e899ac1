"""Repeatable train/test assignments from a hash of the game key and a seed.

A game's assignment depends only on its key, the seed and the round, never
on partitioning or row order, so reruns and restarts give the same splits.
All assignments are narrow projections except stratified folds, which need
exact positions within each class (see :mod:`sideline.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.operators.ranking import global_positions
from sideline.schema import GAME_KEY

_SCALE = 1 << 30


def unit_hash(key_cols, *salt) -> Column:
    """A uniform value in [0, 1) from the key columns and salt values."""
    h = F.xxhash64(*[F.col(c) for c in key_cols], *[F.lit(s) for s in salt])
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                  key=GAME_KEY) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_fraction`` of rows, else 'train'."""
    u = unit_hash(key, "holdout", seed)
    return df.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))


def shuffle_rounds(df: DataFrame, rounds: int = 10, test_fraction: float = 0.2, seed: int = 42,
                   key=GAME_KEY) -> DataFrame:
    """One row per (round, game); each round draws its own test share."""
    r = df.select(*key, F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    u = unit_hash(list(key) + ["round"], "shuffle", seed)
    return r.select(F.lit("shuffle").alias("scheme"), F.col("round").cast("int"), *key,
                    F.when(u < test_fraction, "test").otherwise("train").alias("role"))


def kfold_ids(df: DataFrame, k: int = 5, seed: int = 42, key=GAME_KEY) -> DataFrame:
    """Add ``fold`` in 0..k-1 from the key hash."""
    h = F.xxhash64(*[F.col(c) for c in key], F.lit("kfold"), F.lit(seed))
    return df.withColumn("fold", F.pmod(h, F.lit(k)).cast("int"))


def stratified_fold_ids(df: DataFrame, label: str, k: int = 5, seed: int = 42,
                        key=GAME_KEY) -> DataFrame:
    """Add ``fold`` so that each class is dealt round-robin over the folds.

    Rows are put in (label, hash) order with exact global positions; the
    position within the class modulo k is the fold, so every fold's class
    counts differ by at most one.
    """
    h = unit_hash(key, "strata", seed)
    with_h = df.withColumn("_h", h)
    pos = global_positions(with_h, [F.col(label), F.col("_h")] + [F.col(c) for c in key], "_pos")
    starts = pos.groupBy(label).agg(F.min("_pos").alias("_start"))
    out = pos.join(F.broadcast(starts), label)
    return out.withColumn("fold", F.pmod(F.col("_pos") - F.col("_start"), F.lit(k)).cast("int")) \
        .drop("_h", "_pos", "_start")


def fold_rounds(folded: DataFrame, scheme: str, k: int, key=GAME_KEY) -> DataFrame:
    """One row per (round, game): role 'test' exactly in the round of its fold."""
    r = folded.select(*key, "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("round"))
    return r.select(F.lit(scheme).alias("scheme"), F.col("round").cast("int"), *key,
                    F.when(F.col("fold") == F.col("round"), "test").otherwise("train").alias("role"))
