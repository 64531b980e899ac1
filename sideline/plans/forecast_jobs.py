"""Forecasts of scores from team ratings, and how many seasons a model should learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.ladder import pick_side
from sideline.learn import gram
from sideline.learn import windows as wn
from sideline.learn.stored import all_null
from sideline.operators import matchups as mu
from sideline.operators.ratings import weekly_ratings
from sideline.plans import game_jobs as gj
from sideline.schema import DIFFS, GAME_KEY
from sideline.storage import cut_lineage


def points_forecast(spark: SparkSession, data_dir: str, penalty: float = 10.0, min_week: int = 5) -> DataFrame:
    """Both teams' points, the spread and the total of every game from ``min_week`` on, from earlier weeks only."""
    w = gj.stored_weeks(spark, data_dir)
    g = w.filter(F.col("week") >= min_week).join(weekly_ratings(w, penalty), ["league", "season", "week"])

    def rating(team: str, kind: str):
        return F.coalesce(F.try_element_at("ratings", F.col(team))[kind], F.lit(0.0))

    home = F.col("base") + F.col("home_edge") + rating("home_team", "attack") - rating("away_team", "defence")
    away = F.col("base") + rating("away_team", "attack") - rating("home_team", "defence")
    points = g.select("league", "season", "week", *GAME_KEY[1:], "home_line", "total_line",
                      home.alias("home_points"), away.alias("away_points"))
    spread, total = F.col("away_points") - F.col("home_points"), F.col("home_points") + F.col("away_points")
    return points.select(
        "league", "season", "week", *GAME_KEY[1:], "home_points", "away_points", spread.alias("predicted_spread"),
        total.alias("predicted_total"), pick_side(spread, F.col("home_line")).alias("pick"),
        (total > F.col("total_line")).cast("int").alias("pick_over"))


STUDY_SCHEMA = ("season int, years int, train_games bigint, games bigint, accuracy double, mse double, "
                "margin_r2 double")


def training_window_study(spark: SparkSession, data_dir: str, c: float = 0.003) -> DataFrame:
    """Win and margin models learned from the last 1, 2, 3, ... seasons, each scored on the season that follows.

    The driver holds one small matrix per season and the coefficients; one pass over the matchups scores all models.
    """
    w, form = gj._form_parts(spark, data_dir)
    t = cut_lineage(mu.training_differentials(w, "9999-12-31"))
    features = [F.col(f) for f in DIFFS]
    margins = gram.stats_by(t, features, F.col("margin"), "season")
    wins = gram.stats_by(t, features, F.col("win"), "season")
    played = F.col("played") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    tests = cut_lineage(mu.matchup_features(w, form).filter(played & ~all_null(DIFFS)).select(
        "season", *DIFFS, (F.col("home_score") > F.col("away_score")).cast("double").alias("win"),
        (F.col("away_score") - F.col("home_score")).cast("double").alias("margin")))
    tested = [r["season"] for r in tests.select("season").distinct().collect()]
    windows = [(first, season - 1) for season in sorted(tested) for first in sorted(margins) if first < season
               and 0 < wn.window_stats(wins, (first, season - 1)).sy < wn.window_stats(wins, (first, season - 1)).n]
    if not windows:
        return spark.createDataFrame([], STUDY_SCHEMA)
    models = wn.logistic_models(t, DIFFS, "win", wins, windows, c)
    scored = None
    for season in sorted({last + 1 for _, last in windows}):
        own = [x for x in windows if x[1] == season - 1]
        both = F.array(*[F.struct(
            F.lit(season - x[0]).alias("years"), F.lit(int(wn.window_stats(wins, x).n)).cast("bigint").alias("train_games"),
            models[x].probability().alias("p"), wn.ridge_model(wn.window_stats(margins, x), DIFFS, 1.0).raw_score().alias("m"))
            for x in own])
        part = tests.filter(F.col("season") == season).select("season", "win", "margin", F.inline(both))
        scored = part if scored is None else scored.unionByName(part)
    spread = F.var_pop("margin") * F.count(F.lit(1))
    return scored.groupBy("season", "years", "train_games").agg(
        F.count(F.lit(1)).alias("games"), F.avg(((F.col("p") >= 0.5) == (F.col("win") == 1)).cast("double")).alias("accuracy"),
        F.avg((F.col("win") - F.col("p")) ** 2).alias("mse"),
        F.when(spread > 0, 1 - F.try_divide(F.sum((F.col("margin") - F.col("m")) ** 2), spread)).alias("margin_r2")) \
        .select("season", "years", "train_games", "games", "accuracy", "mse", "margin_r2")
