"""Quantile plots, grids, splits, sweeps, searches and whole recipes against plain versions."""

from collections import Counter
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler

from sideline.learn import search, selection
from sideline.operators import profile, scaling
from sideline.plans import file_jobs, game_jobs, model_jobs, recipes, scoring_jobs
from sideline.schema import EFF8, GAME_KEY

LATE = "2018-08-01"


def test_quantile_plot_equals_numpy(spark, small_dir):
    found = profile.normal_qq(game_jobs.training_differentials(spark, small_dir, LATE), "margin", 40).toPandas().sort_values("i")
    margin = game_jobs.training_differentials(spark, small_dir, LATE).toPandas()["margin"]
    p = (np.arange(1, 41) - 0.5) / 40
    theory = np.array([NormalDist().inv_cdf(x) for x in p])
    slope, intercept = np.polyfit(theory, np.quantile(margin, p), 1)
    assert np.allclose(found["sample"], np.quantile(margin, p)) and np.allclose(found["theoretical"], theory)
    assert np.allclose(found["slope"], slope) and np.allclose(found["intercept"], intercept)


def test_pair_grid_counts_every_pair_of_bins(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"b": rng.normal(size=200).round(1), "a": rng.integers(0, 4, 200) * 1.0, "c": 1.0})
    rows.loc[:9, "a"] = np.nan
    df = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(), "b double, a double, c double")
    found = {tuple(r)[:4]: r["count"] for r in profile.pair_grid(df, ["b", "a", "c"], 5).collect()}

    def bins(x):
        width = (x.max() - x.min()) / 5
        return ((x - x.min()) // width + 1).clip(upper=5) if width else x * 0 + 1

    cut = pd.DataFrame({k: bins(rows[k]) for k in rows})
    assert found == Counter((a, b, int(x), int(y)) for a, b in combinations("abc", 2)
                            for x, y in cut[[a, b]].dropna().itertuples(index=False))


def test_holdout_depends_on_key_and_seed_alone(spark, big_dir):
    split = {tuple(r)[:4]: r["split"] for r in scoring_jobs.holdout_split(spark, big_dir).collect()}
    n, share = len(split), 0.2
    assert abs(np.mean([s == "test" for s in split.values()]) - share) <= 3 * np.sqrt(share * (1 - share) / n)
    shuffled = game_jobs.training_differentials(spark, big_dir).repartition(7).orderBy("margin")
    again = scoring_jobs.sp.holdout_split(shuffled, share, 42).select(*GAME_KEY, "split")
    assert {tuple(r)[:4]: r["split"] for r in again.collect()} == split
    other = {tuple(r)[:4]: r["split"] for r in scoring_jobs.holdout_split(spark, big_dir, seed=1).collect()}
    assert other != split


def test_the_earliest_of_equal_penalties_wins(spark):
    train = spark.createDataFrame([(float(x), 2.0 * x) for x in range(-5, 6)], "x double, margin double")
    graded = spark.createDataFrame([(1.0, 0.0, 0), (-1.0, 0.0, 1), (2.0, 0.0, 1)], "x double, home_line double, covered int")
    sweep = selection.lasso_sweep(train, graded, ["x"], [1000.0, 0.1, 0.01])
    assert [(games, best) for _, games, _, best in sweep] == [(3, True), (3, False), (3, False)]
    assert [rate for _, _, rate, _ in sweep] == pytest.approx([2 / 3] * 3)
    better = selection.lasso_sweep(train, graded.filter("not (x = 2)"), ["x"], [1000.0, 0.1, 0.01])
    assert [(rate, best) for _, _, rate, best in better] == [(0.5, False), (1.0, True), (1.0, False)]


def test_exported_lines_come_back_whole(spark, small_dir):
    games = game_jobs.games(spark, small_dir).filter("home_line is not null").select(*GAME_KEY, "home_line")
    assert sorted(file_jobs.export_lines_csv(spark, small_dir).collect()) == sorted(games.collect())


def test_search_keeps_its_best_pipeline(spark, small_dir):
    args = {"cutoff": LATE, "generations": 2, "population": 3, "k": 2}
    board = model_jobs.model_search(spark, small_dir, **args).toPandas()
    best = board[board.best]
    assert len(board) == 6 and len(best) == 1 and best.iloc[0]["cv_mse"] == board.cv_mse.min() and best.iloc[0]["rank"] == 1
    data = model_jobs.volume_differentials(game_jobs.stored_games(spark, small_dir), LATE)
    fitted = model_jobs.pl.load(best.iloc[0]["model_path"]).transform(data).toPandas()
    assert ((fitted.prediction - fitted.margin) ** 2).mean() < 1.05 * fitted.margin.var()


def test_linear_candidates_share_one_pass_and_equal_spark_fits(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(150, 4))
    rows = [(*map(float, r[:3]), float(3 * r[0] - 20 * r[1] + r[1] * r[2] + r[3]), k % 3) for k, r in enumerate(x)]
    data = spark.createDataFrame(rows, "a double, b double, c double, margin double, fold int").cache()
    fitted = []
    with monkeypatch.context() as patch:
        patch.setattr(search, "fold_mse", lambda data, genome, *rest: fitted.append(genome["model"]) or 1e9)
        board = search.evolve(data, list("abc"), "margin", generations=2)
    assert fitted and "linear" not in fitted
    linear = {g["pre"]: (g, mse) for g, mse in ((search.genome_of(r[2]), r[3]) for r in board) if g["model"] == "linear"}
    assert {"none", "standard", "pca", "poly2"} <= set(linear)
    for genome, mse in linear.values():
        single = [search.fold_mse(data, genome, list("abc"), "margin", fold, 42) for fold in range(3)]
        assert mse == pytest.approx(np.mean(single), rel=1e-5)


def test_neural_recipes_grade_every_later_game(spark, small_dir):
    later = recipes.forward_matchups(spark, small_dir, LATE)
    graded, pushes = later.filter("covered is not null").count(), later.filter("push").count()
    for recipe, steps in ((recipes.neural_classifier_recipe, 60), (recipes.neural_regressor_recipe, 50)):
        found = {r["metric"]: (r["value"], r["n"]) for r in recipe(spark, small_dir, LATE, steps=steps).collect()}
        assert found["pushes"] == (pushes, graded) and found["hit_rate"][1] == graded > 0
        assert 0.3 < found["hit_rate"][0] < 0.9


def test_winner_recipe_reports_holdout_and_later_games_apart(spark, small_dir):
    found = {r["metric"]: (r["value"], r["n"]) for r in recipes.winner_recipe(spark, small_dir, LATE, rounds=2).collect()}
    train = game_jobs.training_differentials(spark, small_dir, LATE).toPandas()
    later = recipes.forward_matchups(spark, small_dir, LATE).filter("win is not null").count()
    assert found["forward_accuracy"][1] == later and 0 < found["holdout_accuracy"][1] < len(train)
    assert found["holdout_accuracy"][0] > max(train.win.mean(), 1 - train.win.mean())
    assert 0.5 < found["test_mean_at_100"][0] <= 1


def test_eliminations_share_passes_and_equal_single_fits(spark, small_dir):
    games = game_jobs.training_differentials(spark, small_dir, LATE)
    data = scaling.fit_scaler(games, EFF8).transform(games, ["win"]).cache()
    passes, started = [], type(data).mapInPandas

    def counted(self, *args):
        passes.append(1)
        return started(self, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(data), "mapInPandas", counted)
        found = selection.elimination_paths(data, EFF8, model_jobs.SWEEP_ALPHAS)
    assert len(passes) < len(EFF8) * 12
    for c in (0.003,):
        for chosen, coefs, intercept in found[c].values():
            rows = VectorAssembler(inputCols=chosen, outputCol="features").transform(data)
            fitted = model_jobs.pl.logistic(c, data.count()).fit(rows)
            assert [*coefs, intercept] == pytest.approx([*fitted.coefficients, fitted.intercept], abs=1e-5)
    won = selection.elimination_paths(data.filter("win = 1"), EFF8, [1.0])[1.0]
    assert sorted(won) == list(range(1, 9)) and won[1] == ([EFF8[-1]], [0.0], float("inf"))
    data.unpersist()
