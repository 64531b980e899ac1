"""Point-in-time team form.

For every team and every week of its league season, bye weeks included,
the team's mean per-game stats over strictly earlier weeks.  Team-games are
reduced to per-week sums and counts, turned into running sums over the
team's played weeks, and each running sum is fanned out to the calendar
weeks that follow it up to the next played week.  Means are sums over
counts per stat, so NULLs are skipped per stat and a mean of weekly means
never occurs.  A week's form only reads weeks before it, so nothing at
week w or later can change a row for week w.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.schema import FORM_STATS

TEAM_KEY = ("league", "season", "team")
FORM_COLUMNS = TEAM_KEY + ("week", "games_before") + FORM_STATS


def weekly_sums(team_games: DataFrame, stats=FORM_STATS) -> DataFrame:
    """(league, season, team, week) with per-stat sums, non-NULL counts and games."""
    aggs = [F.count(F.lit(1)).alias("g")]
    for s in stats:
        aggs += [F.sum(F.col(s).cast("double")).alias(f"s_{s}"), F.count(s).alias(f"n_{s}")]
    return team_games.groupBy(*TEAM_KEY, "week").agg(*aggs)


def team_form(team_games: DataFrame, max_weeks: DataFrame, stats=FORM_STATS) -> DataFrame:
    """Form of each team for weeks 1..max_week of its league season.

    ``max_weeks`` is (league, season, max_week).  Team-games are summed per
    week before they are shuffled, so a team name with very many rows never
    lands on one task.  The running sums (a window over the team's own played
    weeks) and the fan-out to calendar weeks then see at most one row per
    team and week.

    Each played week w with running sums S (weeks <= w) is the form of the
    weeks after it up to the next played week (or the season's last week);
    the weeks up to the first played week have no earlier games.
    """
    weekly = weekly_sums(team_games, stats)
    order = Window.partitionBy(*TEAM_KEY).orderBy("week")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = weekly.select(
        *TEAM_KEY, "week",
        F.lead("week").over(order).alias("next_week"),
        F.row_number().over(order).alias("nth"),
        F.sum("g").over(running).alias("c_g"),
        *[F.sum(f"s_{s}").over(running).alias(f"c_s_{s}") for s in stats],
        *[F.sum(f"n_{s}").over(running).alias(f"c_n_{s}") for s in stats])
    cum = cum.join(max_weeks, ["league", "season"])

    def weeks(start, stop):
        return F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))

    after = F.struct(
        weeks(F.col("week") + 1, F.coalesce(F.col("next_week"), F.col("max_week"))).alias("weeks"),
        F.lit(False).alias("empty"))
    before = F.struct(
        weeks(F.lit(1), F.when(F.col("nth") == 1, F.col("week")).otherwise(F.lit(0))).alias("weeks"),
        F.lit(True).alias("empty"))
    spans = cum.select("*", F.inline(F.array(after, before)))
    rows = spans.select("*", F.explode("weeks").alias("form_week"))
    cols = [F.when(F.col("empty"), F.lit(0)).otherwise(F.col("c_g")).cast("bigint").alias("games_before")]
    for s in stats:
        cols.append(F.when(~F.col("empty"), F.try_divide(F.col(f"c_s_{s}"), F.col(f"c_n_{s}")))
                    .cast("double").alias(s))
    return rows.select(*TEAM_KEY, F.col("form_week").cast("int").alias("week"), *cols)
