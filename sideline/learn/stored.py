"""Stored linear models: coefficients kept as table rows, applied as expressions.

A model is a handful of rows (one per feature, with its scaler centre and
scale), so the driver reads those rows and builds one column expression;
scoring is then a narrow projection over the games with no join or shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    model_id: int
    kind: str
    trained_through: object
    intercept: float
    terms: tuple  # (feature, coef, center, scale) in position order

    @property
    def features(self) -> list[str]:
        return [t[0] for t in self.terms]

    def raw_score(self) -> Column:
        """intercept + sum(coef * z), z = (x - center) / scale.

        A NULL feature counts as 0 before scaling; a NULL, NaN or zero scale
        is taken as 1 (the scaler was not kept or the column was constant).
        """
        parts = []
        for feat, coef, center, scale in self.terms:
            s = 1.0 if scale is None or math.isnan(scale) or scale == 0 else float(scale)
            c = 0.0 if center is None or math.isnan(center) else float(center)
            x = F.coalesce(F.col(feat).cast("double"), F.lit(0.0))
            parts.append(F.lit(float(coef)) * ((x - F.lit(c)) / F.lit(s)))
        return reduce(add, parts, F.lit(float(self.intercept)))

    def probability(self) -> Column:
        """Logistic models give P(home win); other kinds give NULL."""
        if self.kind == "logistic":
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.raw_score()))
        return F.lit(None).cast("double")


def load_linear_model(models: DataFrame, model_id: int) -> LinearModel:
    """Read one model's rows (bounded: one per feature) to the driver."""
    rows = (models.filter(F.col("model_id") == model_id)
            .dropDuplicates(["model_id", "feature"]).orderBy("position").collect())
    if not rows:
        raise ValueError(f"no stored model with model_id {model_id}")
    head = rows[0]
    terms = tuple((r["feature"], r["coef"], r["center"], r["scale"]) for r in rows)
    return LinearModel(int(head["model_id"]), head["kind"], head["trained_through"],
                       float(head["intercept"]), terms)


def all_null(cols) -> Column:
    """True when every one of ``cols`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
