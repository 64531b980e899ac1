"""Z-scores fitted on one set of rows and applied to another.

The fit is a single global aggregate (a mean and a population deviation per
feature); the driver holds those 2 x d numbers and the transform is a
projection with literals, so applying it needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    features: tuple
    means: tuple
    scales: tuple

    def column(self, feat: str, fill: float = 0.0) -> Column:
        i = self.features.index(feat)
        x = F.coalesce(F.col(feat).cast("double"), F.lit(float(fill)))
        return (x - F.lit(self.means[i])) / F.lit(self.scales[i])

    def transform(self, df: DataFrame, keep=()) -> DataFrame:
        """``keep`` columns followed by the z-scored features (NULL x taken as 0)."""
        return df.select(*keep, *[self.column(f).alias(f) for f in self.features])

    def rows(self):
        return [(f, m, s) for f, m, s in zip(self.features, self.means, self.scales)]


def fit_scaler(df: DataFrame, features) -> Scaler:
    """Mean and population deviation of each feature; a deviation of 0 becomes 1.

    NULL values are left out of the fit (Spark's aggregates skip them).
    """
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = df.agg(*aggs).collect()[0]
    means, scales = [], []
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        means.append(0.0 if m is None else float(m))
        scales.append(1.0 if s is None or s == 0 or s != s else float(s))
    return Scaler(tuple(features), tuple(means), tuple(scales))
