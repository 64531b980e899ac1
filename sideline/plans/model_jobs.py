"""Model training jobs: fit on earlier games, predict, save with the scaler.

The training set is checkpointed once per job: every solver pass re-reads
it, and a lost executor then recomputes from the checkpoint instead of the
raw exports.  The driver holds coefficients and metrics only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from sideline.learn import gram
from sideline.learn import pipelines as pl
from sideline.operators import matchups as mu
from sideline.operators import scaling
from sideline.operators import splits as sp
from sideline.plans import game_jobs as gj
from sideline.schema import DIFFS, EFF8, GAME_KEY, VOL8
from sideline.storage import cut_lineage, run_folder

PREDICTION_SCHEMA = ("league string, game_date date, home_team string, away_team string, "
                     "split string, prediction double")
PREDICTION_COLUMNS = ("league", "game_date", "home_team", "away_team", "split", "prediction")
SWEEP_ALPHAS = (0.0001, 0.0003, 0.0006, 0.001, 0.003, 0.006, 0.01, 0.03, 0.06, 0.1, 0.3, 0.6,
                1.0, 3.0, 6.0, 10.0)
RIDGE_ALPHAS = (0.1, 0.3, 0.9, 1.0, 1.3, 1.9, 2.0, 2.3, 2.9)


def raw_yard_differentials(games: DataFrame, cutoff: str = gj.DEFAULT_CUTOFF) -> DataFrame:
    """Training rows with pass_diff and rush_diff from net pass and rush yards (not per play)."""
    t = mu.training_differentials(games, cutoff)
    g = games.select(*GAME_KEY,
                     (F.col("home_net_pass_yds") - F.col("away_net_pass_yds")).cast("double").alias("np"),
                     (F.col("home_rush_yds") - F.col("away_rush_yds")).cast("double").alias("ry"))
    return t.join(g, list(GAME_KEY)).withColumn("pass_diff", F.coalesce("np", F.lit(0.0))) \
        .withColumn("rush_diff", F.coalesce("ry", F.lit(0.0))).drop("np", "ry")


def volume_differentials(games: DataFrame, cutoff: str = gj.DEFAULT_CUTOFF) -> DataFrame:
    """Same-game volume differentials (home minus away) with the margin label."""
    g = games.filter(F.col("played") & (F.col("game_date") < F.lit(cutoff).cast("date"))
                     & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())

    def d(stat):
        return F.coalesce((F.col(f"home_{stat}") - F.col(f"away_{stat}")).cast("double"), F.lit(0.0))

    return g.select(
        "league", "season", "game_date", "home_team", "away_team",
        d("rush_att").alias("rush_attempt_diff"), d("turnovers").alias("turn_diff"),
        d("total_yds").alias("yards_diff"), d("third_rate").alias("third_diff"),
        d("sacks").alias("sack_diff"), d("sack_yds").alias("sack_ydiff"),
        d("poss_share").alias("poss_diff"), d("pass_att").alias("p_attempt_diff"),
        (F.col("away_score") - F.col("home_score")).alias("margin"),
        (F.col("home_score") > F.col("away_score")).cast("int").alias("win"))


def _empty(spark):
    return spark.createDataFrame([], PREDICTION_SCHEMA)


def _split_training(train_all: DataFrame, seed: int) -> DataFrame:
    return cut_lineage(sp.holdout_split(train_all, 0.2, seed))


def _predictions(model, data: DataFrame, kind: str) -> DataFrame:
    scored = model.transform(data)
    if kind == "probability":
        pred = vector_to_array(F.col("probability"))[1]
    else:
        pred = F.col("prediction").cast("double")
    return scored.select(*GAME_KEY, "split", pred.alias("prediction"))


def fit_and_predict(spark, data: DataFrame, features, estimator_for, kind: str,
                    save_to: str | None = None):
    """Fit on the 'train' rows of ``data``; predict every row.  Returns (predictions, model)."""
    train = data.filter(F.col("split") == "train")
    n = train.count()
    if n == 0:
        return _empty(spark), None
    model = pl.fit_scaled(train, features, estimator_for(n))
    if save_to:
        pl.save(model, save_to)
    return _predictions(model, data, kind), model


def fit_linear_svm(spark: SparkSession, data_dir: str, seed: int = 42,
                   model_dir: str | None = None) -> DataFrame:
    """Linear SVM for home wins on EFF8; the model and its scaler are saved."""
    data = _split_training(gj.training_differentials(spark, data_dir), seed)
    out = model_dir or run_folder(spark, "linear_svm")
    preds, _ = fit_and_predict(spark, data, EFF8, lambda n: pl.linear_svm(), "class", out)
    return preds


def fit_logistic(spark: SparkSession, data_dir: str, c: float = 0.003, seed: int = 42,
                 model_dir: str | None = None) -> DataFrame:
    """L2 logistic regression for home wins on all nine differentials; P(win) per game."""
    data = _split_training(gj.training_differentials(spark, data_dir), seed)
    out = model_dir or run_folder(spark, "logistic")
    preds, _ = fit_and_predict(spark, data, DIFFS, lambda n: pl.logistic(c, n), "probability", out)
    return preds


def fit_lasso(spark: SparkSession, data_dir: str, alpha: float = 0.01, seed: int = 42) -> DataFrame:
    """L1 regression of the away-minus-home margin on EFF8."""
    data = _split_training(gj.training_differentials(spark, data_dir), seed)
    preds, _ = fit_and_predict(spark, data, EFF8, lambda n: pl.lasso(alpha), "value")
    return preds


def fit_forest(spark: SparkSession, data_dir: str, trees: int = 500, seed: int = 42) -> DataFrame:
    """500-tree regression forest on the 0/1 win label; its output is P(home win)."""
    data = _split_training(gj.training_differentials(spark, data_dir), seed)
    preds, _ = fit_and_predict(spark, data, DIFFS, lambda n: pl.forest(trees, seed), "value")
    return preds


def fit_mlp_classifier(spark: SparkSession, data_dir: str, seed: int = 42,
                       steps: int = 1000, batch: int = 100, hidden=(300, 300, 300)) -> DataFrame:
    """Three 300-unit hidden layers on raw-yard EFF8 differentials; P(home win).

    1000 Adagrad steps of about 100 rows each, every partition giving its
    share of each minibatch.
    """
    from sideline.learn import mlp
    data = _split_training(raw_yard_differentials(gj.stored_games(spark, data_dir)), seed)
    train = data.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return _empty(spark)
    scaler = scaling.fit_scaler(train, EFF8)
    params = mlp.train_classifier(_scaled_array(train, scaler, EFF8), "x", "win", hidden,
                                  steps, batch, seed=seed)
    prob = mlp.predict_column(params, [scaler.column(f) for f in EFF8], "logistic")
    return data.select(*GAME_KEY, "split", prob.alias("prediction"))


def fit_ridge_path(spark: SparkSession, data_dir: str, alphas=RIDGE_ALPHAS) -> DataFrame:
    """Ridge coefficients of the margin on z-scored differentials, one set per penalty.

    One distributed aggregate gives the centred Gram matrix and cross
    products (size d x d); every penalty is then a d x d solve on the driver.
    """
    t = gj.training_differentials(spark, data_dir)
    scaler = scaling.fit_scaler(t, DIFFS)
    stats = gram.stats_by(t, [scaler.column(f) for f in DIFFS], F.col("margin")).get(None)
    rows = []
    for a in alphas if stats else ():
        beta, intercept = gram.ridge_from_stats(stats, a)
        rows += [(float(a), f, float(v)) for f, v in zip(DIFFS + ("intercept",), [*beta, intercept])]
    return spark.createDataFrame(rows, "alpha double, term string, value double")


def _scaled_array(df: DataFrame, scaler, features) -> DataFrame:
    return df.withColumn("x", F.array(*[scaler.column(f) for f in features]))


def fit_mlp_regressor(spark: SparkSession, data_dir: str, seed: int = 42, steps: int = 500,
                      hidden=(100, 100, 100)) -> DataFrame:
    """Three 100-unit hidden layers on the 0/1 win label; outputs min-max rescaled over the batch."""
    from sideline.learn import mlp
    from sideline.plans.scoring_jobs import minmax_rescale
    data = _split_training(raw_yard_differentials(gj.stored_games(spark, data_dir)), seed)
    train = data.filter(F.col("split") == "train")
    if train.count() == 0:
        return _empty(spark)
    scaler = scaling.fit_scaler(train, EFF8)
    params = mlp.train_regressor(_scaled_array(train, scaler, EFF8), "x", "win",
                                 hidden=hidden, steps=steps, seed=seed)
    raw = data.select(*GAME_KEY, "split", "win",
                      mlp.predict_column(params, [scaler.column(f) for f in EFF8]).alias("raw"))
    scaled = minmax_rescale(raw, "raw", "prediction")
    return scaled.select(*PREDICTION_COLUMNS)


def eliminate_features(spark: SparkSession, data_dir: str, keep: int = 4, c: float = 1.0,
                       features=DIFFS) -> DataFrame:
    """Recursive elimination: refit L2 logistic and drop the smallest |coefficient|.

    The scaled training frame is checkpointed once and every refit reads it.
    """
    from sideline.learn.selection import recursive_elimination
    t = gj.training_differentials(spark, data_dir)
    scaler = scaling.fit_scaler(t, features)
    data = cut_lineage(scaler.transform(t, ["win"]))
    order = recursive_elimination(data, list(features), keep, c)
    rows = [(f, order.get(f), f not in order) for f in features]
    return spark.createDataFrame(rows, "feature string, removed_at int, kept boolean")


def feature_importances(spark: SparkSession, data_dir: str, seed: int = 99,
                        features=DIFFS) -> DataFrame:
    """Decision-tree importances for home wins, with the tree's training accuracy."""
    from pyspark.ml.feature import VectorAssembler
    t = cut_lineage(gj.training_differentials(spark, data_dir))
    if t.limit(1).count() == 0:
        return spark.createDataFrame([], "feature string, importance double, train_accuracy double")
    va = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    data = va.transform(t)
    tree = pl.decision_tree(seed).fit(data)
    acc = tree.transform(data).agg(F.avg((F.col("prediction") == F.col("win")).cast("double"))) \
        .collect()[0][0]
    imp = tree.featureImportances.toArray()
    rows = [(f, float(imp[i]) if len(imp) > i else 0.0, float(acc)) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double, train_accuracy double")


def top_importances(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 99) -> DataFrame:
    """The k most important features, most important first (ties by name)."""
    from pyspark.sql import Window
    imp = feature_importances(spark, data_dir, seed)
    # One row per feature: a window over that bounded handful of rows.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance") \
        .filter(F.col("rank") <= k)


def save_and_reload_model(spark: SparkSession, data_dir: str, c: float = 0.003, seed: int = 42,
                          model_dir: str | None = None) -> DataFrame:
    """Fit the logistic model, save it with its scaler, reload it and score both ways."""
    from sideline.learn.stored import all_null
    data = _split_training(gj.training_differentials(spark, data_dir), seed)
    train = data.filter(F.col("split") == "train")
    n = train.count()
    schema = ("league string, game_date date, home_team string, away_team string, "
              "before double, after double")
    if n == 0:
        return spark.createDataFrame([], schema)
    model = pl.fit_scaled(train, DIFFS, pl.logistic(c, n))
    out = model_dir or run_folder(spark, "saved_logistic")
    pl.save(model, out)
    loaded = pl.load(out)
    m = gj.matchup_features(spark, data_dir)
    m = cut_lineage(m.filter(~all_null(DIFFS)).select(*GAME_KEY, *DIFFS))
    before = model.transform(m).select(*GAME_KEY, vector_to_array("probability")[1].alias("before"))
    after = loaded.transform(m).select(*GAME_KEY, vector_to_array("probability")[1].alias("after"))
    return before.join(after, list(GAME_KEY))


def tuning_season(games: DataFrame, cutoff: str) -> int | None:
    """The first season in ``games`` with a game on or after ``cutoff``."""
    return games.filter(F.col("game_date") >= F.lit(cutoff).cast("date")).agg(F.min("season")).first()[0]


def sweep_by_hit_rate(spark: SparkSession, data_dir: str, alphas=SWEEP_ALPHAS,
                      cutoff: str = gj.DEFAULT_CUTOFF, tuning_seasons=None) -> DataFrame:
    """Lasso margin model at each penalty, backtested on the tuning seasons."""
    from sideline.learn.selection import lasso_sweep
    t = cut_lineage(gj.training_differentials(spark, data_dir, cutoff))
    w, form = gj._form_parts(spark, data_dir)
    seasons = tuning_seasons or [tuning_season(w, cutoff)]
    m = mu.matchup_features(w, form).filter(F.col("season").isin(list(seasons)))
    from sideline.operators.decisions import cover_outcomes
    graded = cut_lineage(m.join(cover_outcomes(w).select(*GAME_KEY, "covered"), list(GAME_KEY)))
    res = lasso_sweep(t, graded, EFF8, alphas)
    return spark.createDataFrame(res, "alpha double, games bigint, hit_rate double, best boolean")


def learning_curve(spark: SparkSession, data_dir: str, rounds: int = 10, seed: int = 42,
                   sizes=(0.1, 0.325, 0.55, 0.775, 1.0), parallelism: int = 8,
                   cutoff: str = gj.DEFAULT_CUTOFF) -> DataFrame:
    """Train/test accuracy of the linear SVM at five nested training sizes over shuffle rounds."""
    from sideline.learn.selection import curve_points
    t = cut_lineage(gj.training_differentials(spark, data_dir, cutoff))
    res = curve_points(t, EFF8, "win", lambda: pl.linear_svm(), rounds, sizes, parallelism, seed)
    return spark.createDataFrame(res, CURVE_SCHEMA)


CURVE_SCHEMA = ("size double, n_train double, train_mean double, train_std double, "
                "test_mean double, test_std double")


def margin_learning_curve(spark: SparkSession, data_dir: str, alpha: float = 10.0, rounds: int = 100, seed: int = 42,
                          sizes=(0.1, 0.325, 0.55, 0.775, 1.0), cutoff: str = gj.DEFAULT_CUTOFF) -> DataFrame:
    """R2 of the Lasso margin model at five nested training sizes over many shuffle rounds."""
    from sideline.learn.selection import least_squares_curve
    t = gj.training_differentials(spark, data_dir, cutoff)
    return spark.createDataFrame(least_squares_curve(t, EFF8, "margin", alpha, rounds, sizes, seed), CURVE_SCHEMA)


def explain_trees(model, train: DataFrame, features, label: str) -> DataFrame:
    """(feature, importance, rank, score) of a fitted pipeline that ends in a tree or forest.

    ``score`` is R2 of a regressor, or accuracy of a classifier, on ``train``.
    """
    trees = model.stages[-1]
    y, p = F.col(label).cast("double"), F.col(trees.getPredictionCol())
    if hasattr(trees, "numClasses"):
        score = F.avg((p == y).cast("double"))
    else:
        score = 1 - F.try_divide(F.sum((y - p) ** 2), F.var_pop(y) * F.count(y))
    score = model.transform(train).agg(score).first()[0]
    found = trees.featureImportances.toArray()
    ranked = sorted(zip(features, found.tolist()), key=lambda x: (-x[1], x[0]))
    return train.sparkSession.createDataFrame(
        [(f, v, k, score) for k, (f, v) in enumerate(ranked, 1)],
        "feature string, importance double, rank int, score double")


def model_importances(spark: SparkSession, data_dir: str, trees: int = 500, seed: int = 42) -> DataFrame:
    """Importances of the regression forest's features, with its score on its training games."""
    data = _split_training(gj.training_differentials(spark, data_dir), seed)
    _, model = fit_and_predict(spark, data, DIFFS, lambda n: pl.forest(trees, seed), "value")
    if model is None:
        return spark.createDataFrame([], "feature string, importance double, rank int, score double")
    return explain_trees(model, data.filter(F.col("split") == "train"), DIFFS, "win")


PCA_LASSO_ALPHAS = tuple(round(10 ** (k / 4), 8) for k in range(-16, 5))


def pca_lasso_matrix(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                     alphas=PCA_LASSO_ALPHAS) -> DataFrame:
    """Centre, rotate onto all principal components, Lasso with a cross-validated penalty.

    Folds come from a hash of the row id and the seed.  One aggregate gives
    each fold's sufficient statistics; every (penalty, fold) fit, including
    the fold's own principal axes, is solved from them on the driver, and
    the penalty with the least out-of-fold squared error wins (the smallest
    on ties).  Each row is then scored by the model fitted without its fold,
    as one column expression.
    """
    from sideline.learn import gram
    from sideline.sources.files import scan_labeled_matrix as scan
    from sideline.storage import read_table

    raw = read_table(spark, data_dir, "labeled_matrix")
    d = len(raw.columns) - 2
    m = scan(raw).filter(~F.exists("features", lambda x: x.isNull()))
    data = cut_lineage(sp.kfold_ids(m, k, seed, key=("row_id",)))
    xs = [F.col("features")[i] for i in range(d)]
    per_fold = gram.stats_by(data, xs, F.col("label"), "fold")
    schema = "row_id bigint, fold int, prediction double"
    if not per_fold:
        return spark.createDataFrame([], schema)
    total = None
    for st in per_fold.values():
        total = st if total is None else total + st
    models = {}

    def fit(train, alpha):
        return gram.lasso_from_stats(train, alpha, gram.principal_axes(train))

    errors = []
    for alpha in alphas:
        err = 0.0
        for f, held in per_fold.items():
            train = total - held
            if train.n < 2:
                continue
            beta, c = fit(train, alpha)
            err += held.sse(beta, c)
        errors.append(err)
    chosen = alphas[int(np.argmin(errors))]
    for f, held in per_fold.items():
        train = total - held
        models[f] = fit(train, chosen) if train.n >= 2 else fit(total, chosen)
    pred = None
    for f, (beta, c) in models.items():
        expr = gram.linear_column(xs, beta, c)
        pred = F.when(F.col("fold") == f, expr) if pred is None else pred.when(F.col("fold") == f, expr)
    return data.select("row_id", "fold", pred.alias("prediction"))


SEARCH_CUTOFF = "2016-08-01"


def model_search(spark: SparkSession, data_dir: str, cutoff: str = SEARCH_CUTOFF,
                 generations: int = 5, population: int = 10, k: int = 5, seed: int = 42,
                 model_dir: str | None = None, games: DataFrame | None = None) -> DataFrame:
    """Leaderboard of an evolutionary pipeline search on volume differentials (margin label).

    Every scored candidate is a row; the winner is refitted on all training
    rows and saved, and its path is given on the best row.  ``games`` spares
    reading the exports where the caller has stored the games already.
    """
    from sideline.learn import search
    schema = ("generation int, candidate int, pipeline string, cv_mse double, rank int, "
              "best boolean, model_path string")
    t = volume_differentials(gj.games(spark, data_dir) if games is None else games, cutoff)
    data = cut_lineage(sp.kfold_ids(t, k, seed))
    if data.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    board = search.evolve(data, VOL8, "margin", generations, population, seed)
    order = sorted(board, key=lambda r: (r[3], r[0], r[1]))
    winner = order[0][2]
    out = model_dir or run_folder(spark, "search_winner")
    pl.save(search.build(search.genome_of(winner), VOL8, "margin", seed).fit(data), out)
    rank = {id(r): i + 1 for i, r in enumerate(order)}
    rows = [(g, c, d, s, rank[id(r)], r is order[0], out if r is order[0] else None)
            for r in board for (g, c, d, s) in [r]]
    return spark.createDataFrame(rows, schema)
