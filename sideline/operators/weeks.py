"""Week numbers of a league season.

A week runs Tuesday to Monday.  The first game of a league season is in
week 1, and each Tuesday after it starts a new week, so a season whose
first game falls on a Tuesday numbers that day week 2.  A table of
overrides can pin given dates (the final) to a fixed week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.operators.dedupe import one_per_key

SEASON_KEY = ("league", "season")


def week_number(first_date: Column, game_date: Column) -> Column:
    """1 + the number of Tuesdays in [first_date, game_date]."""
    # The last Tuesday strictly before first_date; whole weeks from it count Tuesdays.
    anchor = F.next_day(F.date_sub(first_date, 8), "TU")
    return (F.floor(F.datediff(game_date, anchor) / 7) + 1).cast("int")


def season_spans(games: DataFrame) -> DataFrame:
    """(league, season, first_date, last_date, games, played_games).

    A grouped aggregate with map-side partial aggregation, so a league
    season holding a large share of the rows still spreads over tasks.
    """
    return games.groupBy(*SEASON_KEY).agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("played")).alias("played_games"),
    )


def clean_overrides(overrides: DataFrame) -> DataFrame:
    """One override per (league, season, game_date)."""
    ov = overrides.select("league", "season", "game_date", F.col("week").alias("override_week"))
    return one_per_key(ov, ["league", "season", "game_date"])


def with_weeks(games: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``week`` to every game, placeholders included.

    The season start comes from an aggregate joined back on the season key;
    the joined side has one row per league season, which AQE broadcasts when
    its measured size is small and sort-merges otherwise.
    """
    starts = season_spans(games).select(*SEASON_KEY, "first_date")
    ov = clean_overrides(overrides)
    out = games.join(starts, list(SEASON_KEY), "left") \
        .join(ov, ["league", "season", "game_date"], "left")
    week = F.coalesce(F.col("override_week"), week_number(F.col("first_date"), F.col("game_date")))
    return out.withColumn("week", week).drop("first_date", "override_week")


def last_weeks(weeks: DataFrame) -> DataFrame:
    """(league, season, max_week) over games that carry a week."""
    return weeks.groupBy(*SEASON_KEY).agg(F.max("week").alias("max_week"))


def latest_week_games(weeks: DataFrame) -> DataFrame:
    """Games of each league season's largest week."""
    return weeks.join(last_weeks(weeks), list(SEASON_KEY)) \
        .filter(F.col("week") == F.col("max_week")).drop("max_week")
