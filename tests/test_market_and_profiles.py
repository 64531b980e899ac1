"""Line grading, corrections, crawl worklist, panels and curves against brute-force versions (rows made up for the tests)."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from rows import raw_frame, raw_row
from sideline.functions.ladder import least_probability
from sideline.operators import profile
from sideline.plans import game_jobs, model_jobs, recipes, scoring_jobs
from sideline.schema import DIFFS, GAME_KEY
from sideline.sources import game_exports, market, pages

GAME = list(GAME_KEY)


def test_volume_form_agrees_with_team_form(spark, small_dir):
    key, shared = ["league", "season", "team", "week"], ["games_before", "sacks", "poss_share", "turnovers"]
    a = game_jobs.volume_form(spark, small_dir).toPandas().set_index(key).sort_index()
    b = game_jobs.team_form(spark, small_dir).toPandas().set_index(key).sort_index()
    assert len(a) and a.index.equals(b.index)
    assert np.allclose(a[shared].astype(float), b[shared].astype(float), equal_nan=True)


def test_corrections_list_changes_and_reversals(spark):
    def export(day, score, **more):
        return raw_row("2016-10-02", "Owls", "Jays", hs=score, export=f"e{day}.csv", at=dt.datetime(2016, 12, day), **more)

    rows = [export(1, 21), export(1, 21), export(2, 24), export(3, 24), export(4, 0, placeholder=True), export(5, 21),
            export(6, 50, line=1), export(6, 21, line=2)]
    found = game_exports.corrections(raw_frame(spark, rows)).orderBy("exported_at").collect()
    assert [(r["field"], r["exported_at"].day, r["old_value"], r["new_value"]) for r in found] == [
        ("home_score", 2, 21.0, 24.0), ("home_score", 5, 24.0, 21.0)]


def test_consensus_of_books(spark):
    day = dt.date(2016, 10, 2)
    rows = [("l", day, "Owls", "Jays", b, x) for b, x in (("a", -3.0), ("b", -4.0), ("c", None), ("d", 1.0), ("e", -3.5))]
    rows.append(("l", day, "Bats", "Jays", "a", 2.0))
    df = spark.createDataFrame(rows, "league string, game_date date, home_team string, away_team string, book string, home_line double")
    got = {r["home_team"]: tuple(r)[4:] for r in market.consensus_lines(df).collect()}
    assert got == {"Owls": (4, -3.25, -4.0, 1.0, 5.0), "Bats": (1, 2.0, 2.0, 2.0, 0.0)}


def test_refit_ladder_rises_and_keeps_the_wins(spark, small_dir):
    got = scoring_jobs.refit_spread_ladder(spark, small_dir).toPandas().sort_values("size")
    assert (np.diff(got["fitted_rate"]) >= -1e-12).all()
    assert abs((got["games"] * got["fitted_rate"]).sum() - got["favourite_wins"].sum()) < 1e-6
    sizes = spark.createDataFrame([(0.5,), (1.0,), (16.5,), (17.0,), (3.25,), (0.0,)], "size double")
    assert [r[0] for r in sizes.select(least_probability(F.col("size"))).collect()] == [0.5, 0.513, 0.998, None, None, None]


def test_worklist_knows_only_earlier_fetches(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/crawl_pages.parquet")
    got = {(r["page_id"], r["link"]): (r["tries"], r["reason"]) for r in pages.fetch_worklist(table).collect()}
    fetches = [tuple(r) for r in table.select("url", "fetched_at").collect()]
    records = [tuple(r) for r in pages.extract_boxscores(table).select("url", "fetched_at", "played").collect()]
    want = {}
    for page, at, link in pages.boxscore_links(table, keep=["fetched_at"]).select("page_id", "fetched_at", "link").collect():
        known = [played for url, t, played in records if url == link and t <= at]
        if not any(known):
            tries = sum(url == link and t <= at for url, t in fetches)
            want[page, link] = (tries, "new" if not tries else "preview" if known else "failed")
    assert got == want


def test_intervals_of_group_means(spark):
    values = np.random.default_rng(1).normal(3, 2, 400)
    rows = [("a", 1, float(v)) for v in values] + [("a", 2, float(k % 2)) for k in range(900)] + [("b", 1, 1.0)] * 5 + [(None, 1, None)]
    df = spark.createDataFrame(rows, "g string, k int, y double")
    got = {(r["g"], r["k"]): r for r in profile.category_means(df, ["g", "k"], "y").collect()}
    assert set(got) == {("a", 1), ("a", 2), ("b", 1)} and tuple(got["b", 1])[2:] == (5, 1.0, 1.0, 1.0)
    for key, y in ((("a", 1), values), (("a", 2), np.arange(900) % 2)):
        r, se = got[key], np.std(y, ddof=1) / np.sqrt(len(y))
        assert r["n"] == len(y) and abs(r["mean"] - y.mean()) < 1e-9
        assert abs(r["lo"] - (y.mean() - 1.96 * se)) < 0.5 * se and abs(r["hi"] - (y.mean() + 1.96 * se)) < 0.5 * se


def test_densities_of_groups(spark):
    groups = {"a": [1.0, 2.0, 2.0, 5.0], None: [0.5, 4.0], "one": [3.0], "flat": [2.0, 2.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = profile.density_by_group(df, "v", ["g"], 5).collect()
    assert {r["g"] for r in got} == {"a", None} and len(got) == 10
    for r in got:
        v = np.array(groups[r["g"]])
        h = v.std(ddof=1) * len(v) ** -0.2
        assert abs(r["x"] - 5.0 * r["point"] / 4) < 1e-12
        assert abs(r["density"] - np.exp(-((r["x"] - v) / h) ** 2 / 2).sum() / (len(v) * h * np.sqrt(2 * np.pi))) < 1e-12


def test_margin_curve(spark, big_dir):
    got = model_jobs.margin_learning_curve(spark, big_dir, rounds=20).toPandas()
    assert (np.diff(got["n_train"]) > 0).all() and got["train_mean"].between(0, 1).all()
    assert got["test_mean"].iloc[-1] >= got["test_mean"].iloc[0] - 0.02


def test_importances_of_a_fitted_forest(spark, big_dir):
    got = model_jobs.model_importances(spark, big_dir, trees=5).toPandas()
    assert sorted(got["feature"]) == sorted(DIFFS) and abs(got["importance"].sum() - 1) < 1e-9
    assert got["rank"].tolist() == list(range(1, 10)) and got["importance"].is_monotonic_decreasing
    assert got["score"].nunique() == 1 and got["score"].iloc[0] > 0


def test_walk_forward_learns_from_earlier_seasons_only(spark, big_dir):
    got = recipes.walk_forward_backtest(spark, big_dir).toPandas().sort_values("season")
    last = got.iloc[-1]
    earlier = game_jobs.training_differentials(spark, big_dir, f"{int(last['season'])}-08-01")
    assert last["train_games"] == earlier.count() and (np.diff(got["train_games"]) > 0).all()
    assert (got["hits"] <= got["games"]).all() and 0.3 < got["hits"].sum() / got["games"].sum() < 0.8
