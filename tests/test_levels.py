"""Distinct values per column against exact counts (rows made up for the tests)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sideline.operators import levels, profile
from sideline.plans import profile_jobs
from sideline.storage import run_folder

AT = dt.datetime(2016, 9, 20)


def exact(rows, column):
    """Values that are not None, and how many differ."""
    values = [r[column] for r in rows if r[column] is not None]
    return len(values), len({"nan" if isinstance(v, float) and math.isnan(v) else v for v in values})


def test_zero_has_one_sign_and_nan_is_one_value(spark):
    rows = [(0.0, "a"), (-0.0, "A"), (math.nan, ""), (-math.nan, None), (None, " "), (1.5, "")]
    df = spark.createDataFrame(rows, "x double, t string")
    found = levels.sketched_levels(levels.column_sketches(df, ["x", "t"])).collect()
    assert {tuple(r) for r in found} == {("x", 5, 3), ("t", 5, 4)}
    exact_levels = profile.column_levels(df, {"x": "double", "t": "string"}).collect()
    assert {r["variable"]: r["levels"] for r in exact_levels} == {"x": 3, "t": 4}


def test_parts_add_up_to_the_whole_table(spark):
    df = spark.range(200_000).select((F.col("id") % 2).alias("part"), (F.col("id") % 90_000).alias("many"),
                                     (F.col("id") % 99).cast("string").alias("few"))
    merged = {r["variable"]: r["levels"] for r in levels.sketched_levels(
        levels.column_sketches(df, ["many", "few"], ["part"])).collect()}
    assert merged["few"] == 99 and abs(merged["many"] / 90_000 - 1) < 0.05


def feed(spark, folder, rows):
    names = ("line_id bigint, book string, league string, game_date date, home_team string, away_team string, "
             "line_text string, total double, posted_at timestamp, received_at timestamp")
    full = [(k, f"b{k % 3}", "lg", day, f"h{k % 7}", "a", f"{k}", total, AT, AT) for k, day, total in rows]
    spark.createDataFrame(full, names).write.mode("append").parquet(f"{folder}/market_lines.parquet")


def test_a_new_season_leaves_the_others_as_they_were(spark, tmp_path):
    store, folder = run_folder(spark, "levels"), str(tmp_path)
    old = [(k, dt.date(2015, 9, 1) if k % 2 else dt.date(2016, 1, 5), None if k % 5 == 0 else 40.0) for k in range(50)]
    feed(spark, folder, [*old, old[3], old[3]])
    first = {tuple(r) for r in profile_jobs.feed_levels_by_season(spark, folder, store).collect()}
    assert {(2015, "line_id", 52, 50), (None, "line_id", 52, 50), (2015, "total", 42, 1)} <= first
    feed(spark, folder, [(k, dt.date(2016, 8, 1), 41.0) for k in range(40, 70)])
    second = {tuple(r) for r in profile_jobs.feed_levels_by_season(spark, folder, store, since=2016).collect()}
    assert {r for r in first if r[0] == 2015} == {r for r in second if r[0] == 2015}
    assert {(2016, "line_id", 30, 30), (None, "line_id", 82, 70), (None, "total", 72, 2)} <= second


def test_levels_of_the_stored_feed(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/market_lines.parquet")
    rows = [r.asDict() for r in lines.collect()]
    for r in rows:
        r["season"] = r["game_date"].year - (r["game_date"].month < 8)
    for r in profile_jobs.feed_levels_by_season(spark, small_dir).collect():
        filled, n = exact([x for x in rows if r["season"] in (None, x["season"])], r["variable"])
        assert r["filled"] == filled and abs(r["levels"] - n) <= (0.05 * n if n >= 100 else 0)
