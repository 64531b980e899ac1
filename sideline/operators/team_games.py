"""Side-neutral team-game rows.

Each played game becomes two rows, one per team, with the side's stats
under names without the home_/away_ prefix.  Both rows come out of one scan
through ``inline(array(home, away))``, so there is no union and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.parsing import ratio
from sideline.schema import SIDE_STAT_NAMES

TEAM_GAME_COLUMNS = (
    "league", "season", "game_date", "week", "side", "team", "opponent",
) + SIDE_STAT_NAMES + ("pass_ypa", "rush_ypc")


def _side(side: str, team: str, opponent: str):
    return F.struct(
        F.lit(side).alias("side"), F.col(team).alias("team"), F.col(opponent).alias("opponent"),
        *[F.col(f"{side}_{n}").alias(n) for n in SIDE_STAT_NAMES])


def team_games(games: DataFrame) -> DataFrame:
    """Two rows per played game; ``games`` must carry ``week``."""
    base = games.filter(F.col("played")).select(
        "league", "season", "game_date", "week",
        F.inline(F.array(_side("home", "home_team", "away_team"),
                         _side("away", "away_team", "home_team"))))
    return base.select(
        *[c for c in TEAM_GAME_COLUMNS if c not in ("pass_ypa", "rush_ypc")],
        ratio(F.col("pass_yds"), F.col("pass_att")).alias("pass_ypa"),
        ratio(F.col("rush_yds"), F.col("rush_att")).alias("rush_ypc"),
    )


def per_game_rates(prefix: str):
    """pass_ypa and rush_ypc of one side of a wide games row."""
    return (ratio(F.col(f"{prefix}pass_yds"), F.col(f"{prefix}pass_att")),
            ratio(F.col(f"{prefix}rush_yds"), F.col(f"{prefix}rush_att")))
