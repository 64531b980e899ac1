"""Replayed weekly runs against single runs on the rows known then, and bets on made-up quotes."""

import datetime as dt

from pyspark.sql import functions as F

from sideline.functions.ladder import pick_side, prob_to_spread
from sideline.learn.stored import load_linear_model
from sideline.operators import form, matchups, team_games, weeks
from sideline.plans import replay_jobs
from sideline.schema import DIFFS
from sideline.sources import game_exports, market

D, T = dt.date, dt.datetime
COLUMNS = ("week", "game_date", "home_team", "away_team", "home_line", "prob_home_win", "predicted_spread", "pick")


def single_run(raw, overrides, model, at):
    """Picks of the coming games from the rows exported until ``at``."""
    w = weeks.with_weeks(game_exports.clean_games(raw.filter(F.col("exported_at") <= F.lit(at))), overrides)
    known = form.team_form(team_games.team_games(w), weeks.last_weeks(w))
    later = max(at.date(), model.trained_through)
    m = matchups.matchup_features(w.filter(~F.col("played") & (F.col("game_date") > F.lit(later))), known, None)
    m = m.filter(" or ".join(f"{d} is not null" for d in DIFFS)).withColumn("prob_home_win", model.probability())
    m = m.withColumn("predicted_spread", prob_to_spread(F.col("prob_home_win")))
    return {tuple(r) for r in m.withColumn("pick", pick_side(F.col("predicted_spread"), F.col("home_line"))).select(*COLUMNS).collect()}


def rounded(rows):
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows}


def test_replay_equals_single_runs(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/game_rows.parquet")
    overrides = spark.read.parquet(f"{small_dir}/week_overrides.parquet")
    model = load_linear_model(spark.read.parquet(f"{small_dir}/saved_models.parquet"), 101)
    found = replay_jobs.replay_weekly_picks(spark, small_dir).collect()
    runs = sorted({r["exported_at"] for r in raw.select("exported_at").distinct().collect()})
    picked = {r["exported_at"] for r in found}
    assert len(picked) > 2
    for at in [*sorted(picked)[:2], sorted(picked)[-1], next(t for t in runs if t not in picked)]:
        mine = {tuple(r[c] for c in COLUMNS) for r in found if r["exported_at"] == at}
        assert rounded(mine) == rounded(single_run(raw, overrides, model, at))
    final = {(r["game_date"], r["home_team"]): r for r in game_exports.clean_games(raw).collect()}
    for r in found:
        game = final[r["game_date"], r["home_team"]]
        assert (r["home_score"], r["away_score"]) == (game["home_score"], game["away_score"])
        if r["home_score"] is not None and r["home_line"] is not None:
            assert r["covered"] == (r["home_score"] + r["home_line"] > r["away_score"]) and r["hit"] == (r["pick"] == r["covered"])


def test_bets_take_the_best_line_that_had_arrived(spark):
    at = T(2016, 10, 3, 13)
    games = [("lg", D(2016, 10, 9), "H1", "A1", at, 3.0, 20, 10), ("lg", D(2016, 10, 9), "H2", "A2", at, -3.0, 20, 17),
             ("lg", D(2016, 10, 16), "H3", "A3", at, -7.0, 10, 20), ("lg", D(2016, 10, 23), "H4", "A4", at, 1.0, 1, 0)]
    picks = spark.createDataFrame(games, "league string, game_date date, home_team string, away_team string, exported_at timestamp, "
                                         "predicted_spread double, home_score int, away_score int")
    early, late = at - dt.timedelta(hours=5), at + dt.timedelta(hours=1)
    quotes = [(1, "b", 0, -3.0, early, early), (2, "b", 0, -4.0, at, at), (3, "b", 0, 40.0, early, late), (4, "a", 0, 10.0, early, early),
              (5, "c", 0, None, at, at), (6, "z", 1, -3.0, early, early), (7, "y", 1, -3.0, early, early),
              (8, "b", 2, 3.0, early, early), (9, "b", 2, 5.0, early, early), (10, "b", 3, 5.0, late, late)]
    clean = spark.createDataFrame(
        [(i, book, *games[g][:4], line, None, posted, received, True) for i, book, g, line, posted, received in quotes],
        "line_id long, book string, league string, game_date date, home_team string, away_team string, home_line double, "
        "total double, posted_at timestamp, received_at timestamp, matched boolean")
    bets = replay_jobs.with_balance(replay_jobs.settled_bets(picks, replay_jobs.standing_quotes(clean, picks)))
    got = {r["home_team"]: tuple(r[c] for c in ("book", "line_id", "pick", "profit", "balance", "drawdown")) for r in bets.collect()}
    assert got == {"H1": ("a", 4, 1, 10, 10, 0), "H2": ("y", 7, 1, 0, 10, 0), "H3": ("b", 9, 1, -11, -1, 11)}


def test_names_match_whatever_their_case_and_white_space(spark):
    names = ["\tLions", "Lions\n", "LIONS", "LI\u00d3NS", " Lio\u0301ns", "\uff2cions", "Lions\u00a0"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    same = df.select("name", (market.name_key(F.col("name")) == market.name_key(F.lit("Lions"))).alias("plain"),
                     (market.name_key(F.col("name")) == market.name_key(F.lit("li\u00f3ns"))).alias("accent")).collect()
    assert [r["plain"] for r in same] == [True, True, True, False, False, False, True]
    assert [r["accent"] for r in same] == [False, False, False, True, True, False, False]
