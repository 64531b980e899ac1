"""MLlib pipelines for the prediction models.

Every fitted model is a ``PipelineModel`` whose first stage is the z-score
scaler fitted on the training rows (a ``SQLTransformer`` holding the means
and population deviations as literals), so saving the model saves its
scaler and a reloaded model scores raw differentials directly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from sideline.operators.scaling import Scaler, fit_scaler

FEATURES_COL = "features"


def scaler_stage(scaler: Scaler, suffix: str = "_z") -> SQLTransformer:
    """A pipeline stage adding ``<feature>_z`` = (coalesce(x, 0) - mean) / deviation."""
    parts = [f"(coalesce(CAST(`{f}` AS DOUBLE), 0D) - CAST('{m!r}' AS DOUBLE))"
             f" / CAST('{s!r}' AS DOUBLE) AS `{f}{suffix}`"
             for f, m, s in scaler.rows()]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def assembler(features, suffix: str = "_z") -> VectorAssembler:
    return VectorAssembler(inputCols=[f + suffix for f in features], outputCol=FEATURES_COL,
                           handleInvalid="keep")


def fit_scaled(train: DataFrame, features, estimator) -> PipelineModel:
    """Fit scaler (on ``train``), assembler and ``estimator`` as one pipeline model."""
    scaler = fit_scaler(train, features)
    stages = [scaler_stage(scaler), assembler(features), estimator]
    return Pipeline(stages=stages).fit(train)


def linear_svm(label: str = "win") -> LinearSVC:
    return LinearSVC(featuresCol=FEATURES_COL, labelCol=label)


def logistic(c: float, n_rows: int, label: str = "win") -> LogisticRegression:
    """L2 logistic regression with inverse strength ``c`` in the sum-of-losses convention.

    sum(loss) + |w|^2 / (2c) is, per row, mean(loss) + |w|^2 / (2 c n), so
    MLlib's regParam is 1 / (c n); features are pre-scaled, so MLlib's own
    standardisation is off.
    """
    return LogisticRegression(featuresCol=FEATURES_COL, labelCol=label,
                              regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0,
                              standardization=False, maxIter=200, tol=1e-9)


def lasso(alpha: float, label: str = "margin") -> LinearRegression:
    """L1 least squares: mean squared error / 2 + alpha * |w|_1."""
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=label, regParam=alpha,
                            elasticNetParam=1.0, standardization=False, maxIter=500, tol=1e-9)


def forest(trees: int = 500, seed: int = 42, label: str = "win") -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=label, numTrees=trees,
                                 featureSubsetStrategy="all", seed=seed)


def decision_tree(seed: int = 99, label: str = "win") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=FEATURES_COL, labelCol=label, seed=seed)


def save(model: PipelineModel, path: str) -> None:
    """Save to a new folder; an existing folder is an error, never replaced."""
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
