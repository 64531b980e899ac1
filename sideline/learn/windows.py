"""Models fitted on many overlapping windows of seasons at once.

Each season's rows are read once per pass, whatever the number of windows that hold the season:
sufficient statistics of seasons add up to those of a window, and a Newton step of all logistic fits
comes from one Spark job.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.learn.gram import Stats, ridge_from_stats
from sideline.learn.stored import LinearModel

#: First and last season of a window.
Window = tuple[int, int]


def window_stats(by_season: Mapping[int, Stats], window: Window) -> Stats | None:
    """The sufficient statistics of all seasons in ``window`` together."""
    parts = [s for season, s in by_season.items() if window[0] <= season <= window[1]]
    total = None
    for part in parts:
        total = part if total is None else total + part
    return total


def scales(stats: Stats) -> tuple[np.ndarray, np.ndarray]:
    """Means and population deviations of the features; a deviation of 0 becomes 1."""
    variance = np.diag(stats.xx) / stats.n - stats.mean_x ** 2
    # What rounding leaves of a constant column counts as no deviation.
    flat = variance <= 1e-12 * np.maximum(np.diag(stats.xx) / stats.n, 1e-300)
    return stats.mean_x, np.where(flat, 1.0, np.sqrt(np.maximum(variance, 0)))


def _model(features: Sequence[str], means, sds, intercept: float, beta, kind: str) -> LinearModel:
    terms = tuple((f, float(b), float(m), float(s)) for f, b, m, s in zip(features, beta, means, sds))
    return LinearModel(0, kind, None, float(intercept), terms)


def ridge_model(stats: Stats, features: Sequence[str], alpha: float) -> LinearModel:
    """Least squares on z-scored features with penalty ``alpha`` on the squared coefficients."""
    means, sds = scales(stats)
    centred, cross = stats.centred()
    z = Stats(stats.n, np.zeros(len(means)), stats.sy, centred / np.outer(sds, sds),
              cross / sds, stats.yy)
    beta, intercept = ridge_from_stats(z, alpha)
    return _model(features, means, sds, intercept, beta, "linear")


def logistic_models(data: DataFrame, features: Sequence[str], label: str, by_season: Mapping[int, Stats],
                    windows: Sequence[Window], c: float, steps: int = 25) -> dict[Window, LinearModel]:
    """L2 logistic regressions on z-scored features for every window: sum(loss) + |w|^2 / (2c) is least.

    ``data`` has season, the features without NULLs and a 0/1 label, and should be stored.  Every
    pass gives all windows' gradients and curvatures; a window whose step no longer changes it is done.
    """
    d = len(features)
    scaled = {w: scales(window_stats(by_season, w)) for w in windows}
    weights = {w: np.zeros(d + 1) for w in windows}
    penalty = np.diag([0.0] + [1 / c] * d)
    columns = [F.col(f).cast("double").alias(f"x{k}") for k, f in enumerate(features)]
    rows = data.select(F.col("season").alias("season"), *columns, F.col(label).cast("double").alias("y"))
    todo = list(windows)
    for _ in range(steps):
        if not todo:
            break
        current = {w: (weights[w], *scaled[w]) for w in todo}

        def sums(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            totals = np.zeros((len(current), (d + 1) * (d + 2)))
            for batch in batches:
                season, y = batch["season"].to_numpy(), batch["y"].to_numpy()
                x = batch[[f"x{k}" for k in range(d)]].to_numpy()
                for k, ((first, last), (w, means, sds)) in enumerate(current.items()):
                    own = (season >= first) & (season <= last)
                    z = np.column_stack([np.ones(own.sum()), (x[own] - means) / sds])
                    p = 1 / (1 + np.exp(-np.clip(z @ w, -500, 500)))
                    totals[k] += np.concatenate([z.T @ (p - y[own]), ((z * (p * (1 - p))[:, None]).T @ z).ravel()])
            k, place = np.indices(totals.shape)
            yield pd.DataFrame({"w": k.ravel(), "place": place.ravel(), "v": totals.ravel()})

        found = rows.mapInPandas(sums, "w long, place long, v double").groupBy("w", "place").agg(F.sum("v").alias("v")).toPandas()
        totals = np.zeros((len(todo), (d + 1) * (d + 2)))
        totals[found["w"], found["place"]] = found["v"]
        for k, w in enumerate(list(todo)):
            gradient = totals[k, :d + 1] + penalty @ weights[w]
            step = np.linalg.solve(totals[k, d + 1:].reshape(d + 1, d + 1) + penalty + 1e-12 * np.eye(d + 1), gradient)
            # A long step could overshoot where the curve is flat.
            weights[w] = weights[w] - step * min(1.0, 5 / max(np.abs(step).max(), 1e-300))
            if np.abs(step).max() < 1e-9:
                todo.remove(w)
    return {w: _model(features, *scaled[w], weights[w][0], weights[w][1:], "logistic") for w in windows}
