"""Keeping one row per key when rows sharing a key are known copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key) -> DataFrame:
    """One row per ``key`` value; the other columns come from any of its (identical) rows.

    A grouped aggregate with map-side partial aggregation, so redelivered
    copies are combined before the shuffle.  Column order is kept.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    agg = df.groupBy(*key).agg(*[F.any_value(c).alias(c) for c in rest])
    return agg.select(*df.columns)
