"""Attack and defence ratings of teams from the points of earlier games."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_SCHEMA = ("league string, season int, week int, base double, home_edge double, "
                 "ratings map<string, struct<attack: double, defence: double>>")


def point_sums(weeks: DataFrame) -> DataFrame:
    """Games and points of every team against every other by week and side; each played game counts for both teams."""
    def side(team: str, opponent: str, points: str, at_home: bool):
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"),
                        F.col(points).cast("double").alias("points"), F.lit(float(at_home)).alias("home"))

    scored = weeks.filter("played and home_score is not null and away_score is not null")
    rows = scored.select("league", "season", "week", F.inline(F.array(
        side("home_team", "away_team", "home_score", True), side("away_team", "home_team", "away_score", False))))
    return rows.groupBy("league", "season", "week", "team", "opponent", "home").agg(
        F.count(F.lit(1)).cast("double").alias("games"), F.sum("points").alias("points"))


def solve_ratings(sums: pd.DataFrame, last_week: int, penalty: float):
    """(week, base, home edge, teams, attacks, defences) for every week after the first scored one.

    points = base + home edge (home team only) + attack - opponent's defence; squared errors and ``penalty``
    times the squared ratings are least over all earlier weeks.
    """
    teams = sorted(set(sums["team"]) | set(sums["opponent"]))
    place = {t: k for k, t in enumerate(teams)}
    n = len(teams)
    matrix, right = np.zeros((2 * n + 2, 2 * n + 2)), np.zeros(2 * n + 2)
    ridge = np.diag([0.0, 0.0] + [penalty] * (2 * n))
    by_week = dict(tuple(sums.groupby("week")))
    solved = None
    for week in range(int(sums["week"].min()) + 1, last_week + 1):
        new = by_week.get(week - 1)
        if new is not None:
            for team, opponent, home, games, points in new[["team", "opponent", "home", "games", "points"]].itertuples(index=False):
                at = [0, 2 + place[team], 2 + n + place[opponent]]
                signs = np.array([1.0, 1.0, -1.0])
                if home:
                    at, signs = [*at, 1], np.append(signs, 1.0)
                matrix[np.ix_(at, at)] += games * np.outer(signs, signs)
                right[at] += points * signs
            solved = np.linalg.lstsq(matrix + ridge, right, rcond=None)[0]
        yield week, solved[0], solved[1], teams, solved[2:2 + n], solved[2 + n:]


def weekly_ratings(weeks: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Per league, season and week the ratings that all strictly earlier weeks give, for weeks that have any.

    ``weeks`` are the games with their week.  Games are summed per pair of teams before they are
    brought together, so a season's group holds at most one row per pair, side and week.
    """
    last = weeks.groupBy("league", "season").agg(F.max("week").alias("last_week"))

    def rate(sums: pd.DataFrame) -> pd.DataFrame:
        head = sums.iloc[0]
        return pd.DataFrame([
            (head["league"], head["season"], week, base, edge,
             {t: {"attack": float(a), "defence": float(b)} for t, a, b in zip(teams, attack, defence)})
            for week, base, edge, teams, attack, defence in solve_ratings(sums, int(head["last_week"]), penalty)],
            columns=["league", "season", "week", "base", "home_edge", "ratings"])

    return point_sums(weeks).join(last, ["league", "season"]).groupBy("league", "season").applyInPandas(rate, RATING_SCHEMA)
