"""Game-level differentials.

``matchup_features`` compares the two teams of a game on their form going
into the game's week (home minus away); ``training_differentials`` compares
them on the game's own box score.  Both are home-minus-away, so swapping the
sides of a game negates every differential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.operators.team_games import per_game_rates
from sideline.schema import DIFF_OF_STAT, DIFFS

MATCHUP_COLUMNS = ("league", "season", "game_date", "home_team", "away_team", "week",
                   "played", "home_line", "home_score", "away_score") + DIFFS


def matchup_features(weeks: DataFrame, form: DataFrame, min_week: int | None = 5,
                     diff_of_stat=DIFF_OF_STAT) -> DataFrame:
    """Home form minus away form at the game's (league, season, week).

    Two equi-joins of the games onto the same projection of the form table,
    one per side.  The form side of both joins is one identical subtree, so
    Spark computes and exchanges it once and reuses it for the second join;
    AQE broadcasts it when its measured size is small.  A team without a
    form row gives NULL differentials, never a dropped game.
    """
    g = weeks if min_week is None else weeks.filter(F.col("week") >= min_week)
    diffs = [(F.col(f"h.{s}") - F.col(f"a.{s}")).alias(d) for d, s in diff_of_stat]
    return with_both_forms(g, form, [s for _, s in diff_of_stat]) \
        .select(*[F.col(f"g.{c}") for c in MATCHUP_COLUMNS[:10]], *diffs)


def with_both_forms(games: DataFrame, form: DataFrame, stats) -> DataFrame:
    """``games`` (alias g) beside the form of the home team (h) and of the away team (a) going into the week."""
    f = form.select("league", "season", "week", "team", *stats)

    def on(side, team_col):
        return ((F.col("g.league") == F.col(f"{side}.league"))
                & (F.col("g.season") == F.col(f"{side}.season"))
                & (F.col("g.week") == F.col(f"{side}.week"))
                & (F.col(f"g.{team_col}") == F.col(f"{side}.team")))

    return (games.alias("g").join(f.alias("h"), on("h", "home_team"), "left")
            .join(f.alias("a"), on("a", "away_team"), "left"))


TRAINING_COLUMNS = ("league", "season", "game_date", "home_team", "away_team") + DIFFS + (
    "win", "margin")


def game_stat_diffs(games: DataFrame, fill: float | None = 0.0) -> list:
    """Same-game home-minus-away differentials of the form stats."""
    h_ypa, h_ypc = per_game_rates("home_")
    a_ypa, a_ypc = per_game_rates("away_")
    side = {
        "pass_ypa": (h_ypa, a_ypa), "rush_ypc": (h_ypc, a_ypc),
    }
    out = []
    for d, s in DIFF_OF_STAT:
        h, a = side.get(s, (F.col(f"home_{s}"), F.col(f"away_{s}")))
        v = h.cast("double") - a.cast("double")
        if fill is not None:
            v = F.coalesce(v, F.lit(float(fill)))
        out.append(v.alias(d))
    return out


def training_differentials(games: DataFrame, cutoff: str = "2015-08-01",
                           fill: float | None = 0.0) -> DataFrame:
    """Played games before ``cutoff`` as same-game differentials with labels.

    ``win`` is 1 when the home team outscored the away team (a tie is 0);
    ``margin`` is away minus home.  Narrow: a filter and a projection.
    """
    g = games.filter(F.col("played") & (F.col("game_date") < F.lit(cutoff).cast("date"))
                     & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    return g.select(
        "league", "season", "game_date", "home_team", "away_team",
        *game_stat_diffs(g, fill),
        (F.col("home_score") > F.col("away_score")).cast("int").alias("win"),
        (F.col("away_score") - F.col("home_score")).alias("margin"),
    )
