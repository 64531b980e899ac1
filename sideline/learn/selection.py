"""Model selection loops that coordinate ordinary Spark fits.

Each loop reads one checkpointed training frame.  Candidates that share a
scoring pass (the penalty sweep) are scored together: their coefficients
are small, so every candidate's prediction becomes one column expression
and a single aggregate grades them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.learn import gram
from sideline.learn import pipelines as pl
from sideline.operators import scaling
from sideline.operators.splits import unit_hash
from sideline.schema import GAME_KEY


class _Elimination:
    """One penalty's backward elimination: the fit under way and the finished fit of every feature count."""

    def __init__(self, features: list, c: float):
        self.features, self.c, self.active = features, c, list(range(len(features) + 1))
        self.weights = self.good = np.zeros(len(features) + 1)
        self.loss, self.models = np.inf, {}

    def finish(self) -> None:
        """Keep the fit and drop the feature with the smallest coefficient; the next fit starts from the rest."""
        chosen, coefs = self.active[1:], self.weights[self.active[1:]]
        self.models[len(chosen)] = ([self.features[k - 1] for k in chosen], coefs.tolist(), float(self.weights[0]))
        weakest = chosen[int(np.argmin(np.abs(coefs)))]
        self.active.remove(weakest)
        self.weights = np.where(np.arange(len(self.weights)) == weakest, 0.0, self.weights)
        self.loss = np.inf

    def step(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """A Newton step from the sums over all rows at the current weights."""
        penalty = np.append(0.0, np.full(len(self.features), 1 / self.c))
        loss += penalty @ self.weights ** 2 / 2
        if not np.isfinite(loss):
            raise ValueError("features and labels must be finite numbers")
        if loss > self.loss * (1 + 1e-10):
            self.weights = (self.weights + self.good) / 2  # the step went too far
            return
        self.good, self.loss = self.weights, loss
        own = np.ix_(self.active, self.active)
        change = np.zeros(len(self.weights))
        change[self.active] = np.linalg.solve((curvature + np.diag(penalty + 1e-12))[own],
                                              (gradient + penalty * self.weights)[self.active])
        self.weights = self.weights - change
        if np.abs(change).max() < 1e-7:
            self.finish()


def elimination_paths(data: DataFrame, features, cs, least: int = 1, label: str = "win") -> dict:
    """{c: {feature count: (features, coefficients, intercept)}} of L2-logistic backward eliminations.

    sum(loss) + |w|^2 / (2c) is least for every model.  ``data`` has scaled features and a 0/1
    label, and should be stored.  All penalties share each pass over the rows, which gives
    the sums for one Newton step of every fit, so the passes don't multiply with the penalties.
    """
    features = list(features)
    paths = [_Elimination(features, c) for c in cs]
    low, high = data.agg(F.min(label), F.max(label)).first()
    if low == high:  # one outcome alone is certain, whatever the features
        for path in paths:
            while len(path.active) > least:
                path.weights = np.append(np.inf if high else -np.inf, np.zeros(len(features)))
                path.finish()
    rows = data.select(*[F.col(f).cast("double").alias(f"x{k}") for k, f in enumerate(features)],
                       F.col(label).cast("double").alias("y"))
    i, j = np.triu_indices(len(features) + 1)
    while todo := [p for p in paths if len(p.active) > least]:
        weights = np.array([p.weights for p in todo])

        def sums(batches: Iterator[pd.DataFrame], weights=weights) -> Iterator[pd.DataFrame]:
            totals = np.zeros((len(weights), 1 + weights.shape[1] + len(i)))
            for batch in batches:
                x, y = batch.to_numpy(), batch["y"].to_numpy()[:, None]
                x = np.column_stack([np.ones(len(x)), x[:, :-1]])
                score = x @ weights.T
                p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
                totals += np.column_stack([(np.logaddexp(0, score) - y * score).sum(axis=0), (p - y).T @ x,
                                           (p * (1 - p)).T @ (x[:, i] * x[:, j])])
            fit, place = np.indices(totals.shape)
            yield pd.DataFrame({"fit": fit.ravel(), "place": place.ravel(), "v": totals.ravel()})

        found = rows.mapInPandas(sums, "fit long, place long, v double") \
            .groupBy("fit", "place").agg(F.sum("v").alias("v")).toPandas()
        totals = np.zeros((len(todo), 1 + weights.shape[1] + len(i)))
        totals[found["fit"], found["place"]] = found["v"]
        for path, (loss, *rest) in zip(todo, totals):
            curvature = np.zeros((weights.shape[1],) * 2)
            curvature[i, j] = curvature[j, i] = rest[weights.shape[1]:]
            path.step(loss, np.array(rest[:weights.shape[1]]), curvature)
    return {p.c: p.models for p in paths}


def recursive_elimination(data: DataFrame, features: list, keep: int, c: float,
                          label: str = "win") -> dict:
    """{feature: step at which it was removed} for L2-logistic backward elimination."""
    if data.limit(1).count() == 0:
        return {f: step for step, f in enumerate(features[keep:], start=1)}
    models = elimination_paths(data, features, [c], keep + 1, label)[c]
    return {chosen[int(np.argmin(np.abs(coefs)))]: len(features) - count + 1
            for count, (chosen, coefs, _) in models.items()}


def lasso_sweep(train: DataFrame, graded: DataFrame, features, alphas, label: str = "margin"):
    """[(alpha, games, hit_rate, best)]: fit each penalty, grade all in one pass.

    The features are z-scored on ``train``; one aggregate gives their
    sufficient statistics and every penalty is solved from them.  ``graded``
    carries the differentials, ``home_line`` and ``covered``; a predicted
    margin above the line picks the away side (0), otherwise home.  The best
    penalty has the highest hit rate, the earliest in ``alphas`` on ties.
    """
    scaler = scaling.fit_scaler(train, features)
    zs = [scaler.column(f) for f in features]
    st = gram.stats_by(train, zs, F.col(label)).get(None)
    preds = []
    for a in alphas:
        if st is None or st.n < 2:
            preds.append(None)
            continue
        beta, c = gram.lasso_from_stats(st, a)
        preds.append(gram.linear_column(zs, beta, c))
    aggs = [F.count(F.lit(1)).alias("games")]
    for i, p in enumerate(preds):
        if p is None:
            continue
        pick = F.when(p > F.col("home_line"), F.lit(0)).otherwise(F.lit(1))
        aggs.append(F.sum((pick == F.col("covered")).cast("int")).alias(f"h{i}"))
    row = graded.agg(*aggs).collect()[0]
    games = row["games"]
    rates = []
    for i, p in enumerate(preds):
        rates.append(None if p is None or games == 0 else row[f"h{i}"] / games)
    scored = [(r if r is not None else -1.0, -i) for i, r in enumerate(rates)]
    best = max(range(len(alphas)), key=lambda i: scored[i])
    return [(float(a), int(games), rates[i], i == best) for i, a in enumerate(alphas)]


def lasso_margin_model(train: DataFrame, features, alpha: float, label: str = "margin"):
    """(prediction column, scaler) of a Lasso margin model fitted from sufficient statistics."""
    scaler = scaling.fit_scaler(train, features)
    zs = [scaler.column(f) for f in features]
    st = gram.stats_by(train, zs, F.col(label)).get(None)
    if st is None or st.n < 2:
        return None, scaler
    beta, c = gram.lasso_from_stats(st, alpha)
    return gram.linear_column(zs, beta, c), scaler


def accuracy_score(prediction: Column, label: Column) -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((prediction == label).cast("double"))


def r2_score(prediction: Column, label: Column) -> Column:
    """1 - squared error / squared deviation from the mean label; NULL for a constant label."""
    return 1 - F.try_divide(F.sum((label - prediction) ** 2), F.var_pop(label) * F.count(label))


def round_draws(round_number, seed: int) -> tuple[Column, Column]:
    """A game's two uniform draws of one shuffle round: for the test share, and for the nested subsets."""
    key = list(GAME_KEY)
    return unit_hash(key, round_number, "shuffle", seed), unit_hash(key, round_number, "subset", seed)


def curve_points(data: DataFrame, features, label: str, make_estimator, rounds: int, sizes,
                 parallelism: int = 4, seed: int = 42, test_fraction: float = 0.2, score=accuracy_score):
    """[(size, n_train, train_mean, train_std, test_mean, test_std)] over shuffle rounds, for any estimator.

    ``make_estimator`` gives a new estimator for each fit, and ``score(prediction, label)`` the aggregate
    that grades it.  ``data`` has one row per game and should be stored; a game's role in a round
    follows from a hash in the filter, so no copy per round is stored.  Smaller training subsets are
    nested in larger ones.  One aggregate counts all subsets; fits run concurrently, and each is
    scored on its training and test rows in one pass.  A subset with a single label is not fitted.
    """
    target = F.col(label).cast("double")
    role, subset = round_draws(F.col("round"), seed)
    drawn = data.select("*", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round")) \
        .select("round", role.alias("role"), subset.alias("subset"), target.alias("y")).filter(F.col("role") >= test_fraction)
    counted = {r["round"]: r for r in drawn.groupBy("round").agg(*[
        F.struct(F.count_if(F.col("subset") < size).alias("n"), F.min(F.when(F.col("subset") < size, F.col("y"))).alias("low"),
                 F.max(F.when(F.col("subset") < size, F.col("y"))).alias("high")).alias(f"size{k}")
        for k, size in enumerate(sizes)]).collect()}

    def one(args):
        r, k = args
        found = counted[r][f"size{k}"] if r in counted else {"n": 0, "low": None, "high": None}
        if found["low"] == found["high"]:
            return sizes[k], found["n"], None, None
        role, subset = round_draws(r, seed)
        test = role < test_fraction
        rows = data.withColumn("_test", test).filter(test | (subset < sizes[k]))
        model = pl.fit_scaled(rows.filter(~F.col("_test")), features, make_estimator())
        scores = {x["_test"]: x["score"] for x in model.transform(rows).groupBy("_test").agg(
            score(F.col("prediction"), target).alias("score")).collect()}
        return sizes[k], found["n"], scores.get(False), scores.get(True)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, [(r, k) for k in range(len(sizes)) for r in range(rounds)]))
    return _summary(results, sizes)


def least_squares_curve(data: DataFrame, features, label: str, alpha: float, rounds: int, sizes, seed: int = 42,
                        test_fraction: float = 0.2):
    """:func:`curve_points` of a Lasso regression scored by R2, from one aggregate for all rounds.

    Each round's games fall into a test part and one part per step between sizes.  The
    sufficient statistics of those parts add up to every subset, so each fit and score is
    solved on the driver from a few small matrices.
    """
    ordered = sorted(sizes)
    rows = data.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    role, subset = round_draws(F.col("round"), seed)
    part = F.when(role < test_fraction, len(ordered))
    for k, size in enumerate(ordered):
        part = part.when(subset < size, k)
    parts = gram.stats_by(rows.withColumn("part", F.col("round") * (len(ordered) + 1) + part).filter("part is not null"),
                          [F.col(f) for f in features], F.col(label), "part")

    def r2(stats, beta, c):
        total = 0.0 if stats is None else stats.yy - stats.n * stats.mean_y ** 2
        return round(1 - stats.sse(beta, c) / total, 12) if total > 1e-9 else None

    results = []
    for r in range(rounds):
        first, train = r * (len(ordered) + 1), None
        for k, size in enumerate(ordered):
            more = parts.get(first + k)
            train = more if train is None else train if more is None else train + more
            if train is None:
                results.append((size, 0, None, None))
                continue
            beta, c = gram.lasso_from_stats(train, alpha)
            results.append((size, train.n, r2(train, beta, c), r2(parts.get(first + len(ordered)), beta, c)))
    return _summary(results, sizes)


def _summary(results, sizes):
    """Mean and deviation over rounds of (size, n_train, train score, test score), per size."""
    out = []
    for s in sizes:
        pts = [x for x in results if x[0] == s]
        ns = [x[1] for x in pts]
        tr = [x[2] for x in pts if x[2] is not None]
        te = [x[3] for x in pts if x[3] is not None]
        out.append((float(s), float(np.mean(ns)) if ns else None,
                    float(np.mean(tr)) if tr else None, float(np.std(tr)) if tr else None,
                    float(np.mean(te)) if te else None, float(np.std(te)) if te else None))
    return out
