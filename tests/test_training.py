"""Fits and whole recipes on held-out games: better than guessing, repeatable, and saved with their scaler."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sideline.learn import pipelines as pl
from sideline.plans import game_jobs, model_jobs, recipes, scoring_jobs
from sideline.schema import EFF8, GAME_KEY
from sideline.storage import run_folder

GAME = list(GAME_KEY)


@pytest.fixture(scope="module")
def labels(spark, big_dir):
    return game_jobs.training_differentials(spark, big_dir).select(*GAME, "win", "margin").toPandas()


def held_out(predictions, labels):
    rows = predictions.toPandas().merge(labels, on=GAME)
    assert len(rows) == len(labels)
    return rows[rows["split"] == "test"]


def r2(y, p):
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_linear_svm_beats_the_larger_class_and_keeps_its_scaler(spark, big_dir, labels):
    folder = run_folder(spark, "svm-test")
    found = model_jobs.fit_linear_svm(spark, big_dir, model_dir=folder)
    test = held_out(found, labels)
    assert (test["prediction"] == test["win"]).mean() > max(test["win"].mean(), 1 - test["win"].mean())
    again = pl.load(folder).transform(game_jobs.training_differentials(spark, big_dir))
    j = again.select(*GAME, F.col("prediction").alias("again")).join(found, GAME)
    assert j.count() == len(labels) and j.filter("again <> prediction").isEmpty()


def test_lasso_predicts_margins_and_drops_terms(spark, big_dir, labels):
    test = held_out(model_jobs.fit_lasso(spark, big_dir), labels)
    assert r2(test["margin"], test["prediction"]) > 0
    t = game_jobs.training_differentials(spark, big_dir).cache()
    zeros = [int((np.array(pl.fit_scaled(t, EFF8, pl.lasso(a)).stages[-1].coefficients) == 0).sum())
             for a in (min(model_jobs.SWEEP_ALPHAS), max(model_jobs.SWEEP_ALPHAS))]
    t.unpersist()
    assert zeros[1] >= zeros[0] and zeros[1] > 0


def test_forest_gives_probabilities(spark, big_dir, labels):
    test = held_out(model_jobs.fit_forest(spark, big_dir, trees=40), labels)
    assert test["prediction"].between(0, 1).all() and r2(test["win"], test["prediction"]) > 0


def test_neural_classifier_calls_winners(spark, big_dir, labels):
    test = held_out(model_jobs.fit_mlp_classifier(spark, big_dir, steps=120, hidden=(40, 40, 40)), labels)
    larger = max(test["win"].mean(), 1 - test["win"].mean())
    assert test["prediction"].between(0, 1).all()
    assert ((test["prediction"] >= 0.5) == test["win"]).mean() >= larger - 0.02


def test_neural_regressor_orders_winners_first(spark, big_dir, labels):
    found = model_jobs.fit_mlp_regressor(spark, big_dir, steps=60, hidden=(30, 30, 30))
    test = held_out(found, labels)
    ends = found.agg(F.min("prediction"), F.max("prediction")).first()
    assert tuple(ends) == (0.0, 1.0)
    assert np.corrcoef(test["prediction"], test["win"])[0, 1] > 0.3


def test_reloaded_model_scores_alike(spark, big_dir):
    both = model_jobs.save_and_reload_model(spark, big_dir)
    assert not both.isEmpty() and both.filter("not before <=> after").isEmpty()


def test_resampled_splits_have_their_shares(spark, big_dir, labels):
    rows = scoring_jobs.resample_splits(spark, big_dir).toPandas().merge(labels, on=GAME)
    n = len(labels)
    tested = rows[rows["role"] == "test"]
    for scheme, rounds in (("shuffle", 10), ("kfold", 5), ("stratified", 5)):
        sizes = tested[tested["scheme"] == scheme].groupby("round").size()
        assert len(sizes) == rounds and (abs(sizes / n - 0.2) <= 3 * np.sqrt(0.16 / n)).all()
    folds = tested[tested["scheme"] != "shuffle"]
    assert (folds.groupby(["scheme", *GAME]).size() == 1).all()
    shares = folds[folds["scheme"] == "stratified"].groupby("round")["win"].mean()
    assert (abs(shares - labels["win"].mean()) <= 0.02).all()


def test_top_importances_are_ranked(spark, big_dir):
    top = model_jobs.top_importances(spark, big_dir, k=3).orderBy("rank").toPandas()
    assert list(top["rank"]) == [1, 2, 3] and top["importance"].is_monotonic_decreasing


def test_recipes_report_on_later_games(spark, big_dir):
    later = recipes.forward_matchups(spark, big_dir, game_jobs.DEFAULT_CUTOFF)
    graded = later.filter("covered is not null").count()
    forest = {r["metric"]: r for r in recipes.forest_recipe(spark, big_dir, trees=20).collect()}
    assert forest["hit_rate"]["n"] == graded > 0 and 0.4 < forest["hit_rate"]["value"] < 0.9
    assert forest["holdout_r2"]["value"] > 0 and 0 <= forest["home_picks"]["value"] <= graded
    lasso = {r["metric"]: r["value"] for r in recipes.lasso_spread_recipe(spark, big_dir).collect()}
    assert lasso["best_alpha"] in model_jobs.SWEEP_ALPHAS and lasso["holdout_r2"] > 0
