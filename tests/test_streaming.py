"""Streaming upserts equal the batch job, whatever the arrival order, across a restart."""

import datetime as dt
import tempfile

from rows import RAW_SCHEMA, raw_frame, raw_row
from sideline.sources import game_exports as gx
from sideline.streaming import jobs as sj

D = dt.date


def test_export_stream_equals_batch(spark):
    t = [dt.datetime(2016, 9, 10) + dt.timedelta(days=7 * k) for k in range(4)]
    files = [
        [raw_row(D(2016, 9, 8), "A", "B", export="w1", at=t[0], line=1),
         raw_row(D(2016, 9, 15), "A", "C", placeholder=True, export="w1", at=t[0], line=2)],
        [raw_row(D(2016, 9, 8), "A", "B", hs=30, export="w2", at=t[1], line=1),
         raw_row(D(2016, 9, 15), "A", "C", export="w2", at=t[1], line=2),
         raw_row("bad", "A", "C", export="w2", at=t[1], line=3)],
        [raw_row(D(2016, 9, 8), "A", "B", hs=30, export="w3", at=t[2], line=1),
         raw_row(D(2016, 9, 15), "A", "C", hs=3, export="w3", at=t[2], line=2),
         raw_row(D(2016, 9, 22), "B", "C", placeholder=True, export="w3", at=t[2], line=3)],
    ]
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, table = f"{base}/landing", f"{base}/games"

    def land(rows):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        sj.upsert_game_exports(stream, table, f"{base}/ckpt", f"{base}/rejects")

    # The newest export lands first; then a stop; then the older ones and a redelivery.
    land(files[2])
    run()
    land(files[0])
    land(files[1])
    land(files[2])
    run()
    got = sorted(tuple(r) for r in sj.read_games_table(spark, table).collect())
    want = sorted(tuple(r) for r in gx.clean_games(raw_frame(spark, sum(files, []))).collect())
    assert got == want
    rejects = spark.read.parquet(f"{base}/rejects").collect()
    assert [(r["export_file"], r["reason"]) for r in rejects] == [("w2", "bad_date")]


def test_table_rebuilds_from_the_batch_log(spark):
    from sideline.streaming.jobs import EXPORT_RANK
    from sideline.streaming.upsert import rebuild_table
    from sideline.schema import GAME_KEY
    t0 = dt.datetime(2016, 9, 10)
    rows = [raw_row(D(2016, 9, 8), "A", "B", export="w1", at=t0, line=1),
            raw_row(D(2016, 9, 8), "A", "B", hs=28, export="w2", at=t0 + dt.timedelta(days=7), line=1)]
    base = tempfile.mkdtemp(prefix="stream-log-")
    landing, table = f"{base}/landing", f"{base}/games"
    for r in rows:
        raw_frame(spark, [r]).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    sj.upsert_game_exports(stream, table, f"{base}/ckpt", f"{base}/rejects")
    before = sorted(tuple(r) for r in sj.read_games_table(spark, table).collect())
    rebuilt = f"{base}/rebuilt"
    rebuild_table(spark, f"{table}_log", rebuilt, GAME_KEY, EXPORT_RANK, "season")
    after = sorted(tuple(r) for r in sj.read_games_table(spark, rebuilt).collect())
    assert before == after and before[0][8] == 28
