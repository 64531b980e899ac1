"""Raw weekly game exports to the clean games table.

Each export file repeats every game of its season so far, so the raw table
holds many copies of each game.  The ingest keeps one row per game key with
a single hash aggregation: the winning row is the maximum of a
(played, exported_at, line_no) ranking struct, which Spark combines
map-side before the shuffle, so a game or league with many copies never
lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions import parsing as P
from sideline.operators.dedupe import one_per_key
from sideline.schema import (GAME_COLUMNS, GAME_HEAD, GAME_KEY, RAW_GAME_FIELDS, RAW_SIDE_FIELDS,
                             SIDE_STAT_NAMES)

REJECT_HEADER = "header"
REJECT_BAD_DATE = "bad_date"
REJECT_MISSING_TEAM = "missing_team"


def reject_reason(df: DataFrame | None = None) -> Column:
    """Why a raw export row cannot become a game, or NULL when it can."""
    is_header = F.lit(True)
    for f in RAW_GAME_FIELDS:
        is_header = is_header & F.coalesce(F.col(f) == F.lit(f), F.lit(False))
    blank_team = (F.coalesce(F.trim("home_team"), F.lit("")) == "") | (
        F.coalesce(F.trim("away_team"), F.lit("")) == "")
    return (
        F.when(is_header, F.lit(REJECT_HEADER))
        .when(P.iso_date(F.col("game_date")).isNull(), F.lit(REJECT_BAD_DATE))
        .when(blank_team, F.lit(REJECT_MISSING_TEAM))
    )


def _side_values(side: int, prefix: str) -> list[Column]:
    """Typed per-side stats of one raw row (0 = home, 1 = away), named with ``prefix``."""
    f = {k: F.col(v[side]) for k, v in RAW_SIDE_FIELDS.items()}
    pt = P.pass_line(f["pass_tot"])
    vals = [
        P.to_int(f["score"]), P.to_int(f["total_yds"]), P.to_int(f["rush_yds"]),
        P.to_int(f["rush_att"]), P.to_int(f["sacks"]), P.to_int(f["sack_yds"]),
        P.to_int(f["net_pass_yds"]),
        pt["cmp"], pt["att"], pt["yds"], pt["td"], pt["int"],
        P.to_int(f["turnovers"]), P.to_int(f["pens"]), P.to_int(f["pen_yds"]),
        P.to_double(f["third_rate"]), P.to_double(f["fourth_rate"]),
        P.clock_seconds(f["poss"]),
    ]
    return [v.alias(f"{prefix}{n}") for v, n in zip(vals, SIDE_STAT_NAMES[:-1])]


_ZERO_INTS = SIDE_STAT_NAMES[:15] + ("poss_secs",)
_ZERO_RATES = ("third_rate", "fourth_rate")


_EXPRESSIONS: dict = {}


def _typed_expressions():
    """The parse, placeholder and nulling expressions, built once per Spark context.

    Columns are unresolved expressions, so one set serves every DataFrame
    with the raw export columns; building them costs thousands of calls into
    the JVM, which would otherwise be paid on every job.
    """
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    key = id(sc)
    if key in _EXPRESSIONS:
        return _EXPRESSIONS[key]
    gd = P.iso_date(F.col("game_date"))
    parsed = [
        "export_file", "exported_at", "line_no", "league",
        reject_reason(None).alias("reject"),
        P.season_of(gd).alias("season"), gd.alias("game_date"),
        "home_team", "away_team",
        P.home_relative_line(F.col("vegasline"), F.col("home_team"),
                             F.col("away_team")).alias("home_line"),
        P.to_double(F.col("overunder")).alias("total_line"),
        *_side_values(0, "home_"), *_side_values(1, "away_")]
    zero = F.lit(True)
    for side in ("home_", "away_"):
        for n in _ZERO_INTS:
            zero = zero & (F.coalesce(F.col(side + n), F.lit(0)) == 0)
        for n in _ZERO_RATES:
            zero = zero & (F.coalesce(F.col(side + n), F.lit(0.0)) == 0.0)
    stats = []
    for side, other in (("home_", "away_"), ("away_", "home_")):
        for n in SIDE_STAT_NAMES[:-1]:
            stats.append(F.when(F.col("played"), F.col(side + n)).alias(side + n))
        share = P.share(F.col(side + "poss_secs"), F.col(other + "poss_secs"))
        stats.append(F.when(F.col("played"), share).alias(side + "poss_share"))
    _EXPRESSIONS.clear()
    _EXPRESSIONS[key] = (parsed, (~zero).alias("played"), stats)
    return _EXPRESSIONS[key]


def typed_rows(raw: DataFrame) -> DataFrame:
    """Every raw row typed, with its reject reason and its placeholder flag.

    Fields are bound by column name, so the file's column order is irrelevant.
    The parse, the placeholder test and the nulling of placeholder stats are
    separate projections so that each text field is parsed once.
    """
    parsed, played, stats = _typed_expressions()
    flagged = raw.select(*parsed).select("*", played)
    return flagged.select("export_file", "exported_at", "line_no", "reject", *GAME_HEAD, *stats)


def clean_games(raw: DataFrame, columns=GAME_COLUMNS) -> DataFrame:
    """One typed row per game key from the raw export rows.

    Among a game's rows a played row beats a placeholder, then the latest
    ``exported_at``, then the largest ``line_no`` (export file name breaks
    any remaining tie, so the choice never depends on row order).
    ``columns`` limits what is carried through the shuffle.
    """
    typed = typed_rows(raw).filter(F.col("reject").isNull())
    payload = [c for c in columns if c not in GAME_KEY]
    best = F.max(F.struct(
        F.col("played").alias("r_played"), F.col("exported_at").alias("r_at"),
        F.col("line_no").alias("r_line"), F.col("export_file").alias("r_file"),
        *[F.col(c) for c in payload])).alias("best")
    agg = typed.groupBy(*GAME_KEY).agg(best)
    return agg.select(*[F.col(c) if c in GAME_KEY else F.col("best")[c].alias(c)
                        for c in columns])


#: Numbers that a later export may correct.
CORRECTED_FIELDS = ("home_line", "total_line") + tuple(
    c for c in GAME_COLUMNS if c not in GAME_HEAD and not c.endswith("poss_share"))


def corrections(raw: DataFrame) -> DataFrame:
    """One row per game, field and export that changed the field's last known value.

    Rejected rows and placeholders are no versions of a game; of versions exported at the
    same time, the one with the largest ``line_no`` counts.  A NULL changes nothing.
    """
    typed = typed_rows(raw).filter(F.col("reject").isNull() & F.col("played"))
    version = F.max(F.struct("line_no", "export_file", *CORRECTED_FIELDS)).alias("version")
    versions = typed.groupBy(*GAME_KEY, "exported_at").agg(version).select(*GAME_KEY, "exported_at", "version.*")
    earlier = Window.partitionBy(*GAME_KEY).orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)
    known = versions.select("*", *[F.last(f, ignorenulls=True).over(earlier).alias(f"known_{f}")
                                   for f in CORRECTED_FIELDS])
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"known_{f}").cast("double").alias("old_value"),
                                F.col(f).cast("double").alias("new_value")) for f in CORRECTED_FIELDS])
    changed = F.filter(fields, lambda x: x["old_value"] != x["new_value"])
    return known.select(*GAME_KEY, "exported_at", F.inline(changed)).select(
        *GAME_KEY, "field", "exported_at", "old_value", "new_value")


def export_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows the ingest drops, with the reason: (export_file, line_no, reason).

    Each raw line is judged on its own; only the few rejected lines are
    shuffled, to list a redelivered copy of a line once.
    """
    r = raw.select("export_file", "line_no", reject_reason(raw).alias("reason"))
    return one_per_key(r.filter(F.col("reason").isNotNull()), ["export_file", "line_no"])


def write_games(games: DataFrame, path: str) -> None:
    """Store games as Parquet, one folder per season, for partition pruning.

    Rows are rebalanced by season first, so each season gets few files, and a large
    season is split over tasks.
    """
    games.hint("rebalance", "season").write.mode("errorifexists").partitionBy("season").parquet(path)


def read_games(spark, path: str) -> DataFrame:
    """Read a games table written by :func:`write_games`, columns in table order."""
    return spark.read.parquet(path).select(*GAME_COLUMNS)
