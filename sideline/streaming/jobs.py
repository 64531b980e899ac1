"""Incremental versions of the ingest jobs, fed by Structured Streaming.

Each function takes a streaming DataFrame of raw rows (any micro-batch
sizes, any arrival order) and keeps a Parquet table current through
``foreachBatch`` upserts; the final table equals the batch job's result over
all rows.  Each batch's best rows are also kept in ``<table>_log``, from
which the table can be rebuilt.  Rejected rows go to per-batch quarantine
folders written with overwrite, so a replayed batch replaces its own
quarantine instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.schema import GAME_COLUMNS, GAME_KEY
from sideline.sources import game_exports as gx
from sideline.sources import market as mk
from sideline.sources import pages as pg
from sideline.storage import cut_lineage
from sideline.streaming.upsert import merge_batch, read_if_exists, run_to_end

EXPORT_RANK = ("_r_played", "_r_at", "_r_line", "_r_file")
PAGE_RANK = ("_r_played", "_r_at", "_r_id")
QUOTE_RANK = ("posted_at", "line_id")


def _quarantine(df: DataFrame, folder: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={epoch}")


def game_exports_batch(table: str, quarantine: str):
    """The foreachBatch function merging raw export rows into the games table."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        _quarantine(gx.export_rejects(batch), quarantine, epoch)
        typed = gx.typed_rows(batch).filter(F.col("reject").isNull())
        ranked = typed.select(
            F.col("played").alias("_r_played"), F.col("exported_at").alias("_r_at"),
            F.col("line_no").alias("_r_line"), F.col("export_file").alias("_r_file"), *GAME_COLUMNS)
        merge_batch(ranked, table, GAME_KEY, EXPORT_RANK, "season", f"{table}_log", epoch)
    return on_batch


def upsert_game_exports(stream: DataFrame, table: str, checkpoint: str, quarantine: str):
    """Run the export stream to the end of the available input."""
    return run_to_end(stream, game_exports_batch(table, quarantine), checkpoint, "game_exports")


def crawl_pages_batch(table: str, quarantine: str):
    def on_batch(batch: DataFrame, epoch: int) -> None:
        # Pages are parsed once, for the rejects and the records.
        parsed = cut_lineage(pg.parse_boxscores(pg.good_pages(batch)))
        _quarantine(pg.page_rejects(batch, parsed), quarantine, epoch)
        recs = parsed.filter("parsed")
        ranked = recs.select(
            F.col("played").alias("_r_played"), F.col("fetched_at").alias("_r_at"),
            F.col("page_id").alias("_r_id"), "page_id", "url", *GAME_COLUMNS)
        merge_batch(ranked, table, GAME_KEY, PAGE_RANK, "season", f"{table}_log", epoch)
    return on_batch


def upsert_crawl_pages(stream: DataFrame, table: str, checkpoint: str, quarantine: str):
    return run_to_end(stream, crawl_pages_batch(table, quarantine), checkpoint, "crawl_pages")


def closing_lines_batch(table: str, games: DataFrame, quarantine: str):
    """Clean each batch of quotes against the (static) games and keep each book's latest."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        clean = cut_lineage(mk.clean_lines(batch, games))
        _quarantine(mk.unmatched(clean), quarantine, epoch)
        before = F.col("posted_at") < F.date_add(F.col("game_date"), 1).cast("timestamp")
        # By month of the game, so a batch rewrites only the games that are quoted at the time.
        month = (F.year("game_date") * 100 + F.month("game_date")).alias("game_month")
        quotes = clean.filter(F.col("matched") & before).select(
            *GAME_KEY, month, "book", "posted_at", "line_id", "home_line", "total")
        merge_batch(quotes, table, list(GAME_KEY) + ["book"], QUOTE_RANK, "game_month",
                    f"{table}_log", epoch)
    return on_batch


def upsert_closing_lines(stream: DataFrame, games: DataFrame, table: str, checkpoint: str,
                         quarantine: str):
    return run_to_end(stream, closing_lines_batch(table, games, quarantine), checkpoint,
                      "closing_lines")


def read_games_table(spark, table: str, extra=()) -> DataFrame:
    """The maintained games table without its ranking columns."""
    df = read_if_exists(spark, table)
    cols = list(extra) + list(GAME_COLUMNS)
    if df is None:
        from sideline.schema import GAME_TYPES
        types = {"page_id": "bigint", "url": "string", **GAME_TYPES}
        return spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in cols))
    return df.select(*cols)


def read_closing_table(spark, table: str) -> DataFrame:
    cols = list(GAME_KEY) + ["book", "home_line", "total", "posted_at", "line_id"]
    df = read_if_exists(spark, table)
    if df is None:
        return spark.createDataFrame([], "league string, game_date date, home_team string, "
                                         "away_team string, book string, home_line double, "
                                         "total double, posted_at timestamp, line_id bigint")
    return df.select(*cols)
