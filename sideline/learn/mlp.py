"""Feed-forward networks (ReLU hidden layers) trained with few Spark jobs.

MLlib has no neural regressor, and its perceptron classifier takes only full-data steps.
Steps on minibatches read a bounded number of rows however large the table is, so one job
draws those rows over the whole table and one task learns from them, batch by batch.  Steps on
all rows run where the rows are: in every job each partition takes several steps from the
same weights, and the weights are averaged by the partitions' rows.
The driver keeps only the weights and the optimiser state.
"""

from __future__ import annotations

import copy

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _init(sizes, seed):
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        params.append(rng.normal(0.0, np.sqrt(2.0 / a), size=(a, b)))
        params.append(np.zeros(b))
    return params


def _forward(params, x):
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for k in range(n_layers):
        z = h @ params[2 * k] + params[2 * k + 1]
        h = np.maximum(z, 0.0) if k < n_layers - 1 else z
        acts.append(h)
    return acts


def _grad_block(params, x, y, loss):
    """(summed loss, gradient of the summed loss) for one block of rows.

    ``loss`` is 'squared' (half squared error on a linear output) or
    'logistic' (log loss on a sigmoid output); both give the output delta
    prediction - y.
    """
    acts = _forward(params, x)
    out = acts[-1][:, 0]
    if loss == "logistic":
        p = 1.0 / (1.0 + np.exp(-np.clip(out, -35, 35)))
        err = p - y
        value = float(-(y * np.log(p + 1e-12) + (1 - y) * np.log(1 - p + 1e-12)).sum())
    else:
        err = out - y
        value = float(0.5 * err @ err)
    grads = [None] * len(params)
    delta = err[:, None]
    n_layers = len(params) // 2
    for k in reversed(range(n_layers)):
        grads[2 * k] = acts[k].T @ delta
        grads[2 * k + 1] = delta.sum(axis=0)
        if k > 0:
            delta = (delta @ params[2 * k].T) * (acts[k] > 0)
    return value, grads


def predict_array(params, x: np.ndarray, loss: str = "squared") -> np.ndarray:
    out = _forward(params, x)[-1][:, 0]
    if loss == "logistic":
        return 1.0 / (1.0 + np.exp(-np.clip(out, -35, 35)))
    return out


class Optimizer:
    """Weights with the running moments of Adam or Adagrad."""

    def __init__(self, params, kind: str, lr: float):
        self.params, self.kind, self.lr, self.steps = params, kind, lr, 0
        self.m = [np.zeros_like(p) for p in params]
        self.v = [np.zeros_like(p) for p in params]

    def step(self, x, y, loss: str) -> None:
        """One step along the mean gradient of the rows."""
        self.steps += 1
        b1, b2, eps = 0.9, 0.999, 1e-8
        for i, g in enumerate(_grad_block(self.params, x, y, loss)[1]):
            g = g / len(y)
            if self.kind == "adagrad":
                self.v[i] = self.v[i] + g * g
                self.params[i] = self.params[i] - self.lr * g / (np.sqrt(self.v[i]) + eps)
            else:
                self.m[i] = b1 * self.m[i] + (1 - b1) * g
                self.v[i] = b2 * self.v[i] + (1 - b2) * g * g
                mh, vh = self.m[i] / (1 - b1 ** self.steps), self.v[i] / (1 - b2 ** self.steps)
                self.params[i] = self.params[i] - self.lr * mh / (np.sqrt(vh) + eps)


def drawn_rows(df: DataFrame, features_col: str, label_col: str, rows: int, seed: int) -> DataFrame:
    """place, x and y of ``rows`` draws and a few more, in random order by ``place``.

    The table is gone through once in the order of a hash of each row, again with another hash if it
    has fewer rows, and no further than needed.  The draws do not depend on partitions.
    """
    rows += 100 + rows // 20
    n = max(df.count(), 1)
    passes = -(-rows // n)
    row = df.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    place = F.col("_pass") + F.pmod(F.xxhash64(F.lit(seed), *row.columns), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return row.select(place.alias("place"), F.col(features_col).alias("x"), F.col(label_col).cast("double").alias("y")) \
        .filter(F.col("place") < rows / n)


def train_on_batches(df: DataFrame, features_col: str, label_col: str, hidden, steps: int, batch: int,
                     lr: float, seed: int, loss: str, optimizer: str):
    """The weights after ``steps`` steps of ``batch`` rows each."""
    sizes = [len(df.select(features_col).first()[0]), *hidden, 1]

    def learn(batches):
        table = pa.Table.from_batches(batches)
        if not len(table):
            return
        x = np.stack(table["x"].to_numpy())
        y = table["y"].to_numpy()
        fit = Optimizer(_init(sizes, seed), optimizer, lr)
        for k in range(steps):
            at = np.arange(k * batch, (k + 1) * batch) % len(y)
            fit.step(x[at], y[at], loss)
        flat = np.concatenate([p.ravel() for p in fit.params])
        yield pa.RecordBatch.from_arrays([pa.array([flat])], names=["weights"])

    drawn = drawn_rows(df, features_col, label_col, steps * batch, seed)
    flat = np.array(drawn.repartition(1).sortWithinPartitions("place", "x", "y")
                    .mapInArrow(learn, "weights array<double>").first()["weights"])
    shapes = [p.shape for p in _init(sizes, seed)]
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)]


def train_on_all_rows(df: DataFrame, features_col: str, label_col: str, hidden, steps: int, lr: float,
                      seed: int, loss: str, optimizer: str, steps_per_job: int = 25):
    """The weights after ``steps`` steps, each over all rows.

    Every job takes up to ``steps_per_job`` steps in each partition and averages what they lead to.
    """
    sc = df.sparkSession.sparkContext

    def to_block(rows):
        rows = list(rows)
        if rows:
            yield np.asarray([r[0] for r in rows], np.float64), np.asarray([r[1] for r in rows], np.float64)

    def weighted(parts, n):
        return [p * n for p in parts]

    blocks = df.select(features_col, F.col(label_col).cast("double")).rdd.mapPartitions(to_block).persist()
    fit = Optimizer(_init([len(df.select(features_col).first()[0]), *hidden, 1], seed), optimizer, lr)
    try:
        while fit.steps < steps:
            count, shared = min(steps_per_job, steps - fit.steps), sc.broadcast(fit)

            def run(block, count=count, shared=shared):
                own, n = copy.deepcopy(shared.value), len(block[1])
                for _ in range(count):
                    own.step(*block, loss)
                return n, weighted(own.params, n), weighted(own.m, n), weighted(own.v, n)

            n, *sums = blocks.map(run).treeReduce(
                lambda a, b: (a[0] + b[0], *[[x + y for x, y in zip(p, q)] for p, q in zip(a[1:], b[1:])]))
            shared.unpersist(blocking=False)
            fit.params, fit.m, fit.v = ([x / n for x in part] for part in sums)
            fit.steps += count
    finally:
        blocks.unpersist()
    return fit.params


def train_regressor(df: DataFrame, features_col: str, label_col: str, hidden=(100, 100, 100),
                    steps: int = 500, lr: float = 0.003, seed: int = 42):
    """Full-data steps on half squared error (a linear output)."""
    return train_on_all_rows(df, features_col, label_col, hidden, steps, lr, seed, "squared", "adam")


def train_classifier(df: DataFrame, features_col: str, label_col: str, hidden=(300, 300, 300),
                     steps: int = 1000, batch: int = 100, lr: float = 0.01, seed: int = 42):
    """Minibatch Adagrad steps on log loss (a sigmoid output giving P(class 1))."""
    return train_on_batches(df, features_col, label_col, hidden, steps, batch, lr, seed, "logistic", "adagrad")


def predict_column(params, cols, loss: str = "squared"):
    """An Arrow-batched pandas UDF scoring the network on the given feature columns."""
    weights = [p.copy() for p in params]

    @pandas_udf("double")
    def score(*series):
        x = np.column_stack([s.to_numpy(dtype=np.float64) for s in series])
        return pd.Series(predict_array(weights, x, loss))

    return score(*cols)
