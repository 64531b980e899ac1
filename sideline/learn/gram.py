"""Least-squares fits from sufficient statistics.

For linear models on a handful of features, one distributed aggregate
gives everything a squared-error fit needs: n, sums of x and y, the Gram
matrix x'x, x'y and y'y (size d x d).  Any number of penalties, folds or
rotations are then solved on the driver from those numbers, so a
cross-validated Lasso over a grid costs one pass over the data instead of
one pass per solver iteration per candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Stats:
    n: float
    sx: np.ndarray
    sy: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float

    def __sub__(self, o: "Stats") -> "Stats":
        return Stats(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.xx - o.xx,
                     self.xy - o.xy, self.yy - o.yy)

    def __add__(self, o: "Stats") -> "Stats":
        return Stats(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.xx + o.xx,
                     self.xy + o.xy, self.yy + o.yy)

    @property
    def mean_x(self):
        return self.sx / self.n

    @property
    def mean_y(self):
        return self.sy / self.n

    def centred(self):
        """(Sxx, Sxy) around this set's own means."""
        mx, my = self.mean_x, self.mean_y
        return (self.xx - self.n * np.outer(mx, mx), self.xy - self.n * mx * my)

    def sse(self, beta: np.ndarray, c: float) -> float:
        """Sum of (y - c - x.beta)^2 over this set, from its statistics."""
        return float(self.yy - 2 * c * self.sy - 2 * beta @ self.xy + self.n * c * c
                     + 2 * c * beta @ self.sx + beta @ self.xx @ beta)


def stats_by(df: DataFrame, xs: list[Column], y: Column, group: str | None = None) -> dict:
    """{group value: Stats} from one aggregate (a single entry keyed None without a group)."""
    d = len(xs)
    sel = [x.cast("double").alias(f"x{i}") for i, x in enumerate(xs)] + [y.cast("double").alias("y")]
    if group:
        sel.append(F.col(group).alias("g"))
    base = df.select(*sel)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    aggs += [F.sum(f"x{i}").alias(f"sx{i}") for i in range(d)]
    aggs += [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy{i}") for i in range(d)]
    aggs += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx{i}_{j}")
             for i in range(d) for j in range(i, d)]
    rows = (base.groupBy("g").agg(*aggs) if group else base.agg(*aggs)).collect()
    out = {}
    for r in rows:
        if not r["n"]:
            continue
        xx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"] or 0.0
        out[r["g"] if group else None] = Stats(
            float(r["n"]), np.array([r[f"sx{i}"] or 0.0 for i in range(d)]), float(r["sy"] or 0.0),
            xx, np.array([r[f"xy{i}"] or 0.0 for i in range(d)]), float(r["yy"] or 0.0))
    return out


def quadratic_stats_by(df: DataFrame, xs: list[Column], y: Column, group: str) -> dict:
    """{group value: Stats} of ``xs`` followed by their products (squares too, as in ``triu_indices``), in one pass."""
    i, j = np.triu_indices(len(xs))
    size = 2 + len(xs) + len(i)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for g, part in batch.groupby("g"):
                x = part.drop(columns="g").to_numpy()
                x = np.column_stack([np.ones(len(x)), x[:, :-1], x[:, i] * x[:, j], x[:, -1]])
                totals[g] = totals.get(g, 0.0) + x.T @ x
        for g, total in totals.items():
            yield pd.DataFrame({"g": g, "place": np.arange(total.size), "v": total.ravel()})

    found = df.select(F.col(group).cast("long").alias("g"), *[x.cast("double").alias(f"x{k}") for k, x in enumerate(xs)],
                      y.cast("double").alias("y")) \
        .mapInPandas(sums, "g long, place long, v double").groupBy("g", "place").agg(F.sum("v").alias("v")).toPandas()
    out = {}
    for g, part in found.groupby("g"):
        m = part.sort_values("place")["v"].to_numpy().reshape(size, size)
        out[int(g)] = Stats(m[0, 0], m[0, 1:-1], m[0, -1], m[1:-1, 1:-1], m[1:-1, -1], m[-1, -1])
    return out


def lasso_from_stats(s: Stats, alpha: float, rotation: np.ndarray | None = None,
                     iters: int = 10000, tol: float = 1e-12):
    """(beta, intercept) minimising sum((y - c - x.beta)^2) / (2n) + alpha * |beta|_1.

    With ``rotation`` V the penalty applies to the coefficients of the
    rotated features (x - mean) V, as for a Lasso on principal components;
    the returned beta is mapped back to the original features.  Solved by
    cyclic coordinate descent on the centred Gram matrix.
    """
    sxx, sxy = s.centred()
    if rotation is not None:
        sxx = rotation.T @ sxx @ rotation
        sxy = rotation.T @ sxy
    d = len(sxy)
    w = np.zeros(d)
    n = s.n
    diag = np.diag(sxx)
    for _ in range(iters):
        delta = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = sxy[j] - sxx[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - n * alpha, 0.0) / diag[j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    beta = rotation @ w if rotation is not None else w
    c = s.mean_y - float(s.mean_x @ beta)
    return beta, c


def elastic_net_from_stats(s: Stats, reg: float, l1: float, basis: np.ndarray):
    """(beta, intercept) of the elastic net that Spark's ``LinearRegression`` fits with these settings.

    It is fitted on the combinations of features in the columns of ``basis``, each
    divided by its deviation; the returned beta is mapped back to the features.  With
    z for those and w for their coefficients, it minimises sum((y - c - z.w)^2) / (2n)
    + reg * (l1 * |w|_1 + (1 - l1) * |w|^2 / (2 sd(y))).
    """
    sxx, sxy = s.centred()
    sd = np.sqrt(np.maximum(np.einsum("ik,ij,jk->k", basis, sxx, basis) / s.n, 0.0))
    sd_y = np.sqrt(max(s.yy / s.n - s.mean_y ** 2, 0.0))
    beta = np.zeros(len(sxy))
    varies = sd > 1e-7 * sd.max(initial=0.0)
    if varies.any() and sd_y > 0:
        z = basis[:, varies] / sd[varies]
        zz = z.T @ sxx @ z / s.n + reg * (1 - l1) / sd_y * np.eye(z.shape[1])
        zy = z.T @ sxy / s.n
        if reg * l1 > 0:
            w, _ = lasso_from_stats(Stats(1.0, np.zeros(len(zy)), 0.0, zz, zy, 0.0), reg * l1)
        else:
            w = np.linalg.lstsq(zz, zy, rcond=1e-12)[0]
        beta = z @ w
    return beta, s.mean_y - float(s.mean_x @ beta)


def ridge_from_stats(s: Stats, alpha: float):
    """(beta, intercept) minimising sum((y - c - x.beta)^2) + alpha * |beta|^2; the intercept is free."""
    sxx, sxy = s.centred()
    beta = np.linalg.solve(sxx + alpha * np.eye(len(sxy)), sxy)
    return beta, s.mean_y - float(s.mean_x @ beta)


def principal_axes(s: Stats) -> np.ndarray:
    """Eigenvectors of the covariance matrix, largest variance first (all components)."""
    sxx, _ = s.centred()
    vals, vecs = np.linalg.eigh(sxx / max(s.n - 1, 1))
    order = np.argsort(vals)[::-1]
    return vecs[:, order]


def linear_column(xs: list[Column], beta, c) -> Column:
    expr = F.lit(float(c))
    for x, b in zip(xs, beta):
        expr = expr + F.lit(float(b)) * x.cast("double")
    return expr
