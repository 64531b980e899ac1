"""The market-line feed: de-duplicated quotes tied to games, and closing lines.

Team names in the feed differ from the games' spelling in case, spacing and
Unicode composition, so both sides are compared on a normalised key: inner
white space collapsed, trimmed, in lower case, under the ICU ``UNICODE`` collation.
That collation compares canonically equivalent text (composed or decomposed
accents) as equal, and Spark hashes, groups and joins on
collated strings by their collation keys, so the match stays a JVM hash
join with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions import parsing as P
from sideline.operators.dedupe import one_per_key
from sideline.schema import GAME_KEY


NAME_COLLATION = "UNICODE"
WHITE = r"[\s\p{Z}]+"


def name_key(c: Column) -> Column:
    """Comparison key of a team name: single-spaced, trimmed, canonical and case-free."""
    return F.collate(F.lower(F.trim(F.regexp_replace(c, WHITE, " "))), NAME_COLLATION)


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WHITE}|{WHITE}$", "")


def is_pick_text(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return t.startswith("pick") | (t == "pk")


def game_keys(games: DataFrame) -> DataFrame:
    """(league, game_date, hk, ak, home_team, away_team): one spelling per normalised game.

    Distinct games whose names normalise alike keep the smallest spelling,
    so a quote never matches twice.
    """
    keyed = games.select("league", "game_date", name_key(F.col("home_team")).alias("hk"),
                         name_key(F.col("away_team")).alias("ak"), "home_team", "away_team")
    return keyed.groupBy("league", "game_date", "hk", "ak").agg(
        F.min(F.struct("home_team", "away_team")).alias("g")) \
        .select("league", "game_date", "hk", "ak", F.col("g.home_team").alias("g_home"),
                F.col("g.away_team").alias("g_away"))


CLEAN_COLUMNS = ("line_id", "book", "league", "game_date", "home_team", "away_team", "home_line",
                 "total", "posted_at", "received_at", "matched")


def clean_lines(lines: DataFrame, games: DataFrame) -> DataFrame:
    """One row per line_id, tied to its game, with a home-relative line.

    Redelivered copies are removed first, by message, so the quotes of a very
    popular game spread over tasks and the join that follows can be split
    where one game holds most of the rows.
    """
    q = lines.select(
        "line_id", "book", "league", "game_date", "line_text", "total", "posted_at", "received_at",
        trimmed(F.col("home_team")).alias("q_home"), trimmed(F.col("away_team")).alias("q_away"),
        name_key(F.col("home_team")).alias("hk"), name_key(F.col("away_team")).alias("ak"),
        name_key(P.line_favourite(F.col("line_text"))).alias("fk"))
    q = one_per_key(q, ["league", "game_date", "hk", "ak", "line_id"])
    j = q.join(game_keys(games), ["league", "game_date", "hk", "ak"], "left")
    fav = F.col("fk")
    pts = P.line_points(F.col("line_text"))
    home_line = (F.when(is_pick_text(F.col("line_text")), F.lit(0.0))
                 .when(fav == F.col("hk"), -pts).when(fav == F.col("ak"), pts)
                 .otherwise(P.null_double()))
    matched = F.col("g_home").isNotNull()
    return j.select(
        "line_id", "book", "league", "game_date",
        F.when(matched, F.col("g_home")).otherwise(F.col("q_home")).alias("home_team"),
        F.when(matched, F.col("g_away")).otherwise(F.col("q_away")).alias("away_team"),
        home_line.alias("home_line"), "total", "posted_at", "received_at", matched.alias("matched")) \
        .select(*CLEAN_COLUMNS)


def unmatched(clean: DataFrame) -> DataFrame:
    """Quotes with no game ('no_game') or naming neither team ('no_favourite')."""
    reason = F.when(~F.col("matched"), F.lit("no_game")) \
        .when(F.col("home_line").isNull(), F.lit("no_favourite"))
    return clean.select("line_id", "book", "league", "game_date", "home_team", "away_team",
                        reason.alias("reason")).filter(F.col("reason").isNotNull())


CLOSING_COLUMNS = GAME_KEY + ("book", "home_line", "total", "posted_at", "line_id")


def closing_lines(clean: DataFrame) -> DataFrame:
    """Each book's last quote per game posted before the day after the game.

    A max over (posted_at, line_id) per (game, book), aggregated map-side so
    a book holding a large share of the feed is spread over tasks.
    """
    before = F.col("posted_at") < F.date_add(F.col("game_date"), 1).cast("timestamp")
    m = clean.filter(F.col("matched") & before)
    best = F.max(F.struct("posted_at", "line_id", "home_line", "total")).alias("b")
    agg = m.groupBy(*GAME_KEY, "book").agg(best)
    return agg.select(*GAME_KEY, "book", F.col("b.home_line").alias("home_line"),
                      F.col("b.total").alias("total"), F.col("b.posted_at").alias("posted_at"),
                      F.col("b.line_id").alias("line_id"))


def consensus_lines(closing: DataFrame) -> DataFrame:
    """Per game the number of books with a closing line, and the median, ends and spread of those lines."""
    lowest, highest = F.min("home_line"), F.max("home_line")
    return closing.filter(F.col("home_line").isNotNull()).groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("books"), F.median("home_line").alias("consensus_line"),
        lowest.alias("lowest_line"), highest.alias("highest_line"), (highest - lowest).alias("line_spread"))
