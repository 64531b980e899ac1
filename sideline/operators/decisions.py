"""Grading against the market line: covers, picks, hits and hit rates.

Lines are home-relative (negative when the home team is favoured) and a
spread is away minus home, so the home team covers when
``home_score + home_line > away_score``; equality is a push and counts as
not covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.schema import GAME_KEY


def cover_outcomes(games: DataFrame) -> DataFrame:
    """(game key, home_line, margin, covered, push) for gradable played games.

    ``margin`` is away minus home, so the home team covers exactly when
    ``home_line > margin``.
    """
    g = games.filter(F.col("played") & F.col("home_line").isNotNull()
                     & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    adj = F.col("home_score") + F.col("home_line")
    return g.select(
        *GAME_KEY, "home_line",
        (F.col("away_score") - F.col("home_score")).alias("margin"),
        (adj > F.col("away_score")).cast("int").alias("covered"),
        (adj == F.col("away_score")).alias("push"),
    )


def favourite_wins(covers: DataFrame) -> DataFrame:
    """Per absolute line: games, how many the favourite won and the share; even lines and ties are left out.

    ``covers`` is the result of :func:`cover_outcomes`.
    """
    decided = covers.filter((F.col("home_line") != 0) & (F.col("margin") != 0))
    won = ((F.col("home_line") < 0) == (F.col("margin") < 0)).cast("long")
    sums = decided.groupBy(F.abs("home_line").alias("size")).agg(
        F.count(F.lit(1)).alias("games"), F.sum(won).alias("favourite_wins"))
    return sums.withColumn("win_rate", F.col("favourite_wins") / F.col("games"))


def hit_summary(graded: DataFrame, keys=("league", "season"), extra_keys=("model_id",)) -> DataFrame:
    """Hit rate per ``keys`` group plus one overall row with the keys NULL.

    One grouping-sets aggregate: partial sums are combined map-side, so a
    hot league or season does not concentrate rows on one task.
    """
    ek = [k for k in extra_keys if k in graded.columns]
    sets = [[*ek, *keys], ek]
    agg = graded.groupingSets(sets, *ek, *keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("hit"), F.lit(0)).cast("bigint").alias("hits"),
        F.count_if(F.col("push")).alias("pushes"),
        F.count_if(F.col("pick") == 1).alias("home_picks"),
    )
    return agg.withColumn("hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("games")))
