"""Jobs that hand data off as files and read exported files back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.plans import game_jobs as gj
from sideline.schema import GAME_COLUMNS, GAME_KEY, GAME_TYPES, RAW_GAME_FIELDS
from sideline.sources import delimited as dl
from sideline.sources import files as fl
from sideline.sources import game_exports as gx
from sideline.storage import cut_lineage, read_table, run_folder

LINE_TYPES = {"league": "string", "game_date": "date", "home_team": "string",
              "away_team": "string", "home_line": "double"}

EXPORT_COLUMNS = ("export_file", "exported_at", "line_no", "league") + RAW_GAME_FIELDS


def export_games_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write games as header CSV, one folder per season; return the rows read back."""
    out = out_dir or run_folder(spark, "games_csv")
    games = gj.stored_games(spark, data_dir)
    fl.write_csv(games, out, header=True, partition_by=["season"])
    back = cut_lineage(fl.read_csv_by_name(spark, out, GAME_TYPES).select(*GAME_COLUMNS))
    fl.assert_same_rows(games, back)
    return back


def export_lines_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each game's home line as headerless CSV; return the rows read back."""
    out = out_dir or run_folder(spark, "lines_csv")
    lines = cut_lineage(gj.games(spark, data_dir).filter(F.col("home_line").isNotNull())
                        .select(*GAME_KEY, "home_line"))
    fl.write_csv(lines, out, header=False)
    back = cut_lineage(fl.read_csv_positional(spark, out, LINE_TYPES))
    fl.assert_same_rows(lines, back)
    return back


def scan_labeled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.scan_labeled_matrix(read_table(spark, data_dir, "labeled_matrix"))


def load_export_files(spark: SparkSession, files: Mapping[str, Sequence[str]], out_dir: str | None = None) -> DataFrame:
    """Clean games from delimited export files; ``files`` has the paths for each separator.

    Writes the games by season and every broken record with its file, and returns the games read back.
    """
    out = out_dir or run_folder(spark, "loaded_files")
    scanned = dl.scan_files(spark, files, EXPORT_COLUMNS)
    dl.broken_records(scanned).write.mode("errorifexists").parquet(f"{out}/broken")
    rows = dl.sound_records(scanned)
    raw = rows.select("export_file", F.col("exported_at").try_cast("timestamp").alias("exported_at"),
                      F.col("line_no").try_cast("int").alias("line_no"), "league", *RAW_GAME_FIELDS)
    gx.export_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejects")
    gx.write_games(gx.clean_games(raw), f"{out}/games")
    return gx.read_games(spark, f"{out}/games")


def load_matrix_files(spark: SparkSession, files: Mapping[str, Sequence[str]], label: str = "class",
                      row_id: str = "row_id") -> DataFrame:
    """(row_id, features, label) from delimited files of numbers; every other column is a feature.

    Broken records are left out; :func:`sideline.sources.delimited.broken_records` lists them.
    """
    columns = dl.matrix_columns(spark, files)
    rows = dl.sound_records(dl.scan_files(spark, files, columns))
    numbers = [F.col(c).try_cast("long" if c == row_id else "double").alias(c) for c in columns]
    return fl.scan_labeled_matrix(rows.select(*numbers), row_id, label)
