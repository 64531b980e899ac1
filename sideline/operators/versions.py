"""The games table as it was known at each export.

An export repeats its season so far and lists coming games, so a game has a version per export.
The version that counts at a given time is the best of all up to then, by the same rule as in the
whole table: a played row beats a placeholder, then the later export wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.schema import GAME_COLUMNS, GAME_KEY
from sideline.sources.game_exports import typed_rows

#: Stands for a league as one export knew it, wherever operators group by league.
RUN_LEAGUE = "run_league"


def season_runs(typed: DataFrame, exports: DataFrame) -> DataFrame:
    """(league, season, exports): the times of all exports at which the season was known and not yet over."""
    seasons = typed.groupBy("league", "season").agg(F.min("exported_at").alias("first"), F.max("game_date").alias("last"))
    during = (F.col("exported_at") >= F.col("first")) & (F.to_date("exported_at") < F.col("last"))
    return (exports.select("league", "exported_at").distinct().join(seasons, "league").filter(during)
            .groupBy("league", "season").agg(F.sort_array(F.collect_list("exported_at")).alias("exports")))


def games_at_exports(raw: DataFrame) -> DataFrame:
    """The clean games of every unfinished season, once for each export of their league.

    Columns: ``run_league`` (the league and export as one text), ``exported_at`` and those of the games table.
    Each version is spread over the exports up to the game's next one, so a league's exports are
    never joined with all its games.
    """
    typed = typed_rows(raw).filter(F.col("reject").isNull())
    payload = [c for c in GAME_COLUMNS if c not in (*GAME_KEY, "season")]
    best = F.max(F.struct("played", "exported_at", "line_no", "export_file", *[F.col(c).alias(f"v_{c}") for c in payload]))
    versions = typed.groupBy(*GAME_KEY, "season", "exported_at").agg(best.alias("best"))
    order = Window.partitionBy(*GAME_KEY).orderBy("exported_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = versions.select(*GAME_KEY, "season", F.col("exported_at").alias("since"),
                            F.lead("exported_at").over(order).alias("until"), F.max("best").over(so_far).alias("best"))
    runs = season_runs(typed, raw)
    times = F.filter("exports", lambda t: (t >= F.col("since")) & (F.col("until").isNull() | (t < F.col("until"))))
    spread = known.join(runs, ["league", "season"]).withColumn("exported_at", F.explode(times))
    name = F.concat_ws("@", "league", F.col("exported_at").cast("string"))
    return spread.select(name.alias(RUN_LEAGUE), "exported_at", *[
        F.col(f"best.v_{c}").alias(c) if c in payload else F.col(c) for c in GAME_COLUMNS])
