"""Jobs over the exported games: ingest, weeks, team form and matchups.

Each job takes the Spark session and the folder holding the input tables
and returns a lazy DataFrame.  The games table is rebuilt from the raw
exports inside each plan; Spark reuses identical exchanges within a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.operators import form as form_ops
from sideline.operators import matchups as mu
from sideline.operators import team_games as tg
from sideline.operators import weeks as wk
from sideline.sources import game_exports as gx
from sideline.schema import VOLUME_STATS
from sideline.storage import cut_lineage, read_table, run_folder

DEFAULT_CUTOFF = "2015-08-01"


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean games table, one row per game key (lazy)."""
    return gx.clean_games(read_table(spark, data_dir, "game_rows"))


def stored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean games table checkpointed to the shared folder.

    Jobs that read the games several times (weeks, form, matchups) start
    from this copy: a lost executor recomputes from it rather than from the
    raw exports, and the later plans stay small.
    """
    return cut_lineage(games(spark, data_dir))


def ingest_game_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw exports: write games by season and the rejected rows, return the games.

    The returned DataFrame reads the written Parquet back, so later work
    starts from stored files rather than from the raw exports.
    """
    out = out_dir or run_folder(spark, "games")
    raw = read_table(spark, data_dir, "game_rows")
    gx.write_games(gx.clean_games(raw), f"{out}/games")
    gx.export_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejects")
    return gx.read_games(spark, f"{out}/games")


def export_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return gx.export_rejects(read_table(spark, data_dir, "game_rows"))


def export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure that a later export corrected, with its old and new value."""
    return gx.corrections(read_table(spark, data_dir, "game_rows"))


def _weeks_of(spark, data_dir, g: DataFrame) -> DataFrame:
    return wk.with_weeks(g, read_table(spark, data_dir, "week_overrides"))


def season_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("league", "season", "game_date", "home_team", "away_team", "played")
    g = cut_lineage(gx.clean_games(read_table(spark, data_dir, "game_rows"), columns))
    return _weeks_of(spark, data_dir, g).select(*columns, "week")


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.team_games(_weeks_of(spark, data_dir, stored_games(spark, data_dir)))


def stored_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All games with their week, checkpointed."""
    return cut_lineage(_weeks_of(spark, data_dir, stored_games(spark, data_dir)))


def _form_parts(spark, data_dir):
    w = stored_weeks(spark, data_dir)
    form = form_ops.team_form(tg.team_games(w), wk.last_weeks(w))
    return w, form


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return _form_parts(spark, data_dir)[1]


def volume_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team form of the volume and yardage stats, for the search and neural models' matchups."""
    w = stored_weeks(spark, data_dir)
    return form_ops.team_form(tg.team_games(w), wk.last_weeks(w), VOLUME_STATS)


def matchup_features(spark: SparkSession, data_dir: str, min_week: int | None = 5) -> DataFrame:
    w, form = _form_parts(spark, data_dir)
    return mu.matchup_features(w, form, min_week)


def training_differentials(spark: SparkSession, data_dir: str,
                           cutoff: str = DEFAULT_CUTOFF, fill: float = 0.0) -> DataFrame:
    return mu.training_differentials(games(spark, data_dir), cutoff, fill)


def latest_week_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.latest_week_games(season_weeks(spark, data_dir))


def season_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.season_spans(games(spark, data_dir))


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """(league, team, games): each side of each game counts once for its team."""
    g = games(spark, data_dir)
    sides = g.select("league", F.explode(F.array("home_team", "away_team")).alias("team"))
    return sides.groupBy("league", "team").agg(F.count(F.lit(1)).alias("games"))


def team_means_at_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form rows at each league season's latest week only."""
    w, form = _form_parts(spark, data_dir)
    last = wk.last_weeks(w)
    return form.join(last, ["league", "season"]) \
        .filter(F.col("week") == F.col("max_week")).select(*form_ops.FORM_COLUMNS)


def chronological_games(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` games by date, then league and team names.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top ``n`` and only those reach the final merge.
    """
    g = games(spark, data_dir)
    order = ["game_date", "league", "home_team", "away_team"]
    top = g.select("league", "game_date", "home_team", "away_team", "played",
                   "home_score", "away_score").orderBy(*order).limit(n)
    # rank over the n kept rows only: a window over at most n rows.
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
