"""Evolutionary search over preprocessing-and-regressor pipelines.

A candidate is a small genome: one preprocessing step and one regressor
with its settings.  Each generation is scored by k-fold mean squared error
(folds from a hash of the row key, so they are fixed for the whole search);
the best half survive and the other half are refilled with mutated or
crossed-over children, drawn from a seeded generator.  Genomes already
scored are not refitted.

All linear candidates of a search are scored from one pass over the rows: it
sums the products of the features and of their squares and pairs in each fold,
and these sums determine every fit and its held-out error.  Trees, forests and
boosted trees are MLlib fits, one per candidate and fold, that run concurrently
on the cached training rows.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import MinMaxScaler, PCA, PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.learn import gram
from sideline.operators.scaling import fit_scaler

SPACE = {
    "pre": ["none", "standard", "minmax", "pca", "poly2"],
    "model": ["linear", "tree", "forest", "gbt"],
    "reg": [0.0, 0.01, 0.1, 1.0, 10.0],
    "l1": [0.0, 0.5, 1.0],
    "depth": [2, 3, 4, 5, 6, 8],
    "min_rows": [1, 5, 20],
    "trees": [20, 50, 100],
    "step": [0.05, 0.1, 0.3],
}
GENES = list(SPACE)


def random_genome(rng: random.Random) -> dict:
    return {g: rng.choice(SPACE[g]) for g in GENES}


def mutate(parent: dict, rng: random.Random) -> dict:
    child = dict(parent)
    gene = rng.choice(GENES)
    choices = [v for v in SPACE[gene] if v != parent[gene]]
    child[gene] = rng.choice(choices)
    return child


def crossover(a: dict, b: dict, rng: random.Random) -> dict:
    return {g: (a if rng.random() < 0.5 else b)[g] for g in GENES}


def describe(genome: dict) -> str:
    """The genes that matter for this genome, as stable JSON."""
    keep = {"pre": genome["pre"], "model": genome["model"]}
    m = genome["model"]
    if m == "linear":
        keep.update(reg=genome["reg"], l1=genome["l1"])
    elif m == "tree":
        keep.update(depth=genome["depth"], min_rows=genome["min_rows"])
    elif m == "forest":
        keep.update(depth=genome["depth"], trees=genome["trees"])
    else:
        keep.update(depth=genome["depth"], step=genome["step"])
    return json.dumps(keep, sort_keys=True)


def build(genome: dict, features, label: str, seed: int) -> Pipeline:
    stages = [VectorAssembler(inputCols=list(features), outputCol="raw", handleInvalid="keep")]
    pre = genome["pre"]
    col = "raw"
    if pre == "standard":
        stages.append(StandardScaler(inputCol="raw", outputCol="pre", withMean=True, withStd=True))
        col = "pre"
    elif pre == "minmax":
        stages.append(MinMaxScaler(inputCol="raw", outputCol="pre"))
        col = "pre"
    elif pre == "pca":
        stages += [StandardScaler(inputCol="raw", outputCol="std", withMean=True, withStd=True),
                   PCA(k=len(features), inputCol="std", outputCol="pre")]
        col = "pre"
    elif pre == "poly2":
        stages += [StandardScaler(inputCol="raw", outputCol="std", withMean=True, withStd=True),
                   PolynomialExpansion(degree=2, inputCol="std", outputCol="pre")]
        col = "pre"
    m = genome["model"]
    if m == "linear":
        est = LinearRegression(featuresCol=col, labelCol=label, regParam=genome["reg"],
                               elasticNetParam=genome["l1"], maxIter=100)
    elif m == "tree":
        est = DecisionTreeRegressor(featuresCol=col, labelCol=label, maxDepth=genome["depth"],
                                    minInstancesPerNode=genome["min_rows"], seed=seed)
    elif m == "forest":
        est = RandomForestRegressor(featuresCol=col, labelCol=label, maxDepth=genome["depth"],
                                    numTrees=genome["trees"], seed=seed)
    else:
        est = GBTRegressor(featuresCol=col, labelCol=label, maxDepth=genome["depth"],
                           stepSize=genome["step"], maxIter=30, seed=seed)
    stages.append(est)
    return Pipeline(stages=stages)


def linear_basis(pre: str, train: gram.Stats, d: int) -> np.ndarray:
    """The preprocessed features as combinations (columns) of the ``d`` features and their products.

    Constants are left out, as every fit has an intercept.  The regression divides
    each column by its deviation, so scaled features are the features themselves.
    """
    basis = np.eye(len(train.sx))
    if pre not in ("pca", "poly2"):
        return basis[:, :d]
    sxx, _ = train.centred()
    sxx, mean = sxx[:d, :d], train.mean_x[:d]
    sd = np.sqrt(np.diag(sxx) / train.n)
    scale = np.divide(1.0, sd, out=np.zeros(d), where=sd > 1e-9)
    if pre == "pca":
        return basis[:, :d] @ (scale[:, None] * np.linalg.eigh(sxx * np.outer(scale, scale))[1])
    i, j = np.triu_indices(d)
    pairs = np.arange(len(i)) + d
    np.subtract.at(basis, (i, pairs), mean[j])
    np.subtract.at(basis, (j, pairs), mean[i])
    return basis * np.append(scale, scale[i] * scale[j])


def linear_mse(folds: dict, genome: dict, d: int) -> float:
    """Mean over folds of a linear candidate's held-out mean squared error, from the folds' statistics."""
    errs = []
    for fold, held in folds.items():
        train = reduce(add, (s for f, s in folds.items() if f != fold))
        fit = gram.elastic_net_from_stats(train, genome["reg"], genome["l1"], linear_basis(genome["pre"], train, d))
        errs.append(held.sse(*fit) / held.n)
    # Equal models stay equal whatever the order in which their sums were added.
    return round(float(np.mean(errs)), 9)


def fold_mse(data: DataFrame, genome: dict, features, label: str, fold: int, seed: int) -> float:
    """Mean squared error on one fold of the pipeline fitted on the others."""
    model = build(genome, features, label, seed).fit(data.filter(F.col("fold") != fold))
    return RegressionEvaluator(labelCol=label, metricName="mse").evaluate(
        model.transform(data.filter(F.col("fold") == fold)))


def evolve(data: DataFrame, features, label: str, generations: int = 5, population: int = 10,
           seed: int = 42, parallelism: int = 4):
    """[(generation, candidate, description, cv_mse)] for every scored candidate; ``data`` has a ``fold`` column."""
    data = data.select("fold", label, *features).persist()
    scaler = fit_scaler(data, features)
    folds = gram.quadratic_stats_by(data, [scaler.column(f) for f in features], F.col(label), "fold")
    rng = random.Random(seed)
    pop = []
    while len(pop) < population:
        g = random_genome(rng)
        if describe(g) not in {describe(p) for p in pop}:
            pop.append(g)
    scores: dict[str, float] = {}
    board = []
    for gen in range(generations):
        todo = [g for g in pop if describe(g) not in scores]
        fits = [(g, f) for g in todo if g["model"] != "linear" for f in folds]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            errs = iter(list(pool.map(lambda x: fold_mse(data, x[0], features, label, x[1], seed), fits)))
        for g in todo:
            scores[describe(g)] = linear_mse(folds, g, len(features)) if g["model"] == "linear" \
                else float(np.mean([next(errs) for _ in folds]))
        for i, g in enumerate(pop):
            board.append((gen, i, describe(g), scores[describe(g)]))
        ranked = sorted(pop, key=lambda g: (scores[describe(g)], describe(g)))
        parents = ranked[: max(2, population // 2)]
        children = []
        seen = {describe(p) for p in parents}
        tries = 0
        while len(parents) + len(children) < population and tries < 1000:
            tries += 1
            if rng.random() < 0.5:
                child = mutate(rng.choice(parents), rng)
            else:
                child = crossover(rng.choice(parents), rng.choice(parents), rng)
            if describe(child) not in seen:
                seen.add(describe(child))
                children.append(child)
        pop = parents + children
    data.unpersist()
    return board


def genome_of(description: str) -> dict:
    g = {gene: SPACE[gene][0] for gene in GENES}
    g.update(json.loads(description))
    return g
