"""Model jobs: exact solutions, planted signal and repeatability."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sideline.learn import gram
from sideline.plans import game_jobs, model_jobs
from sideline.schema import DIFFS


def test_ridge_path_matches_closed_form(spark, big_dir):
    got = model_jobs.fit_ridge_path(spark, big_dir).toPandas()
    t = game_jobs.training_differentials(spark, big_dir).toPandas()
    x = t[list(DIFFS)].to_numpy(float)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(axis=0)) / sd
    y = t["margin"].to_numpy(float)
    for alpha in (0.1, 2.9):
        zc, yc = z - z.mean(axis=0), y - y.mean()
        b = np.linalg.solve(zc.T @ zc + alpha * np.eye(len(DIFFS)), zc.T @ yc)
        row = got[got["alpha"] == alpha].set_index("term")["value"]
        assert np.allclose(row[list(DIFFS)].to_numpy(), b, rtol=1e-8, atol=1e-8)
        assert abs(row["intercept"] - (y.mean() - z.mean(axis=0) @ b)) < 1e-8


def test_lasso_from_statistics_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 3))
    y = 2.0 * x[:, 0] - 1.0 * x[:, 1] + 0.5 + rng.normal(scale=0.1, size=4000)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}))
    st = gram.stats_by(df, [F.col("a"), F.col("b"), F.col("c")], F.col("y"))[None]
    beta, c = gram.lasso_from_stats(st, 0.01)
    assert np.allclose(beta, [1.99, -0.99, 0.0], atol=0.02) and abs(c - 0.5) < 0.02
    beta_big, _ = gram.lasso_from_stats(st, 10.0)
    assert np.all(beta_big == 0.0)


def test_pca_lasso_close_to_least_squares(spark, small_dir):
    pred = model_jobs.pca_lasso_matrix(spark, small_dir).toPandas()
    m = spark.read.parquet(f"{small_dir}/labeled_matrix.parquet").toPandas().drop_duplicates("row_id")
    m = m.dropna()
    feats = [c for c in m.columns if c not in ("row_id", "class")]
    j = m.merge(pred, on="row_id")
    assert len(j) == len(pred) == len(m)
    y = j["class"].to_numpy()
    oof_ols = np.zeros(len(j))
    for f in range(5):
        tr, te = j["fold"] != f, j["fold"] == f
        xt = np.column_stack([np.ones(tr.sum()), j.loc[tr, feats].to_numpy()])
        b = np.linalg.lstsq(xt, y[tr.to_numpy()], rcond=None)[0]
        oof_ols[te.to_numpy()] = np.column_stack([np.ones(te.sum()), j.loc[te, feats].to_numpy()]) @ b
    sst = ((y - y.mean()) ** 2).sum()
    r2 = 1 - ((y - j["prediction"].to_numpy()) ** 2).sum() / sst
    r2_ols = 1 - ((y - oof_ols) ** 2).sum() / sst
    assert r2 >= 0.95 * r2_ols


def test_logistic_beats_base_rate_and_repeats(spark, big_dir):
    p1 = model_jobs.fit_logistic(spark, big_dir).toPandas()
    p2 = model_jobs.fit_logistic(spark, big_dir).toPandas()
    key = ["league", "game_date", "home_team", "away_team"]
    p1, p2 = p1.sort_values(key).reset_index(drop=True), p2.sort_values(key).reset_index(drop=True)
    assert np.allclose(p1["prediction"], p2["prediction"]) and (p1["split"] == p2["split"]).all()
    t = game_jobs.training_differentials(spark, big_dir).toPandas().merge(p1, on=key)
    test, train = t[t["split"] == "test"], t[t["split"] == "train"]
    share = train["win"].mean()
    eps = 1e-12
    ll = -(test["win"] * np.log(test["prediction"] + eps)
           + (1 - test["win"]) * np.log(1 - test["prediction"] + eps)).mean()
    ll0 = -(test["win"] * np.log(share) + (1 - test["win"]) * np.log(1 - share)).mean()
    assert ll < ll0
    assert 0.1 < (t["split"] == "test").mean() < 0.3


def test_elimination_keeps_requested_count(spark, big_dir):
    out = model_jobs.eliminate_features(spark, big_dir).toPandas()
    assert out["kept"].sum() == 4 and sorted(out["removed_at"].dropna()) == [1, 2, 3, 4, 5]


def test_importances_sum_to_one(spark, big_dir):
    imp = model_jobs.feature_importances(spark, big_dir).toPandas()
    assert abs(imp["importance"].sum() - 1) < 1e-9 and (imp["importance"] >= 0).all()
    t = game_jobs.training_differentials(spark, big_dir).toPandas()
    assert imp["train_accuracy"].iloc[0] >= max(t["win"].mean(), 1 - t["win"].mean())
