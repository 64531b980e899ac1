"""Profiles of the training features and of the games table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.parsing import season_of
from sideline.operators import levels as lv
from sideline.operators import profile as pr
from sideline.plans import game_jobs as gj
from sideline.schema import DIFFS, GAME_TYPES
from sideline.storage import cut_lineage, read_table, run_folder

#: Folder column of stored seasons; no column of the feed has this name.
SEASON_PART = "feed_season"
X_COLUMNS = DIFFS + ("margin",)


def _training(spark, data_dir):
    return cut_lineage(gj.training_differentials(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.correlation_matrix(gj.training_differentials(spark, data_dir), list(X_COLUMNS))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.target_correlations(gj.training_differentials(spark, data_dir), list(DIFFS), "margin") \
        .select("feature", "r", "abs_r", "rank")


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.shape_moments(gj.training_differentials(spark, data_dir), list(X_COLUMNS))


def normal_qq(spark: SparkSession, data_dir: str, column: str = "margin", points: int = 100) -> DataFrame:
    return pr.normal_qq(gj.training_differentials(spark, data_dir), column, points)


def histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return pr.histograms(_training(spark, data_dir), list(X_COLUMNS), bins)


def pair_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return pr.pair_grid(_training(spark, data_dir), list(DIFFS), bins)


def density_by_class(spark: SparkSession, data_dir: str, variable: str = "turn_diff",
                     points: int = 100) -> DataFrame:
    return pr.density_by_class(_training(spark, data_dir), variable, "win", points)


def category_means(spark: SparkSession, data_dir: str, category: str = "season",
                   target: str = "win") -> DataFrame:
    return pr.category_means(gj.training_differentials(spark, data_dir), [category], target)


def category_means_by_facet(spark: SparkSession, data_dir: str, facet: str = "league", category: str = "season",
                            target: str = "win") -> DataFrame:
    """Mean of ``target`` with its interval per category, in a panel per facet."""
    return pr.category_means(gj.training_differentials(spark, data_dir), [facet, category], target)


def density_by_facet(spark: SparkSession, data_dir: str, variable: str = "turn_diff", row: str = "league",
                     column: str = "season", points: int = 100) -> DataFrame:
    """Density of ``variable`` for home wins and losses, in a grid of panels that share their axis."""
    return pr.density_by_group(_training(spark, data_dir), variable, [row, column, "win"], points)


def column_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.column_levels(gj.games(spark, data_dir), GAME_TYPES)


def approx_column_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = pr.approx_levels(read_table(spark, data_dir, "game_rows"), "game_rows")
    games = pr.approx_levels(cut_lineage(gj.games(spark, data_dir)), "ingest_game_exports")
    return raw.unionByName(games)


def feed_levels_by_season(spark: SparkSession, data_dir: str, store: str | None = None,
                          since: int | None = None) -> DataFrame:
    """Distinct values of every column of the line feed, per season and overall (season NULL).

    ``store`` keeps the seasons' sketches.  With ``since``, only that season and later ones are read
    and stored anew; all other rows come from the store.
    """
    lines = read_table(spark, data_dir, "market_lines")
    store = store or run_folder(spark, "feed_levels")
    dated = lines.withColumn(SEASON_PART, season_of(F.col("game_date")))
    if since is not None:
        dated = dated.filter((F.col("game_date") >= F.make_date(F.lit(since), F.lit(8), F.lit(1))))
    lv.keep_sketches(dated, lines.columns, SEASON_PART, store)
    kept = spark.read.parquet(store).withColumn("season", F.col(SEASON_PART).cast("int"))
    seasons = lv.sketched_levels(kept.filter("season is not null"), "season")
    return seasons.unionByName(lv.sketched_levels(kept).withColumn("season", F.lit(None).cast("int"))) \
        .select("season", "variable", "filled", "levels")
