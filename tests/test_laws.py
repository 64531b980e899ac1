"""Point-in-time and symmetry laws of the feature jobs, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from rows import raw_frame, raw_row
from sideline.operators import form as form_ops
from sideline.schema import RAW_GAME_FIELDS
from sideline.operators import matchups as mu
from sideline.operators import team_games as tg
from sideline.operators import weeks as wk
from sideline.sources import game_exports as gx

D = dt.date


def _overrides(spark):
    return spark.createDataFrame([], "league string, season int, game_date date, week int")


def _form(spark, rows):
    g = gx.clean_games(raw_frame(spark, rows))
    w = wk.with_weeks(g, _overrides(spark))
    return w, form_ops.team_form(tg.team_games(w), wk.last_weeks(w))


def test_form_means_skip_byes_and_use_earlier_weeks_only(spark):
    # A plays 10 sacks in week 1, 20 and 30 in week 2, has a bye in week 3; the season runs to week 4.
    rows = [raw_row(D(2016, 9, 8), "A", "B", sacks=(10, 1), line=1),
            raw_row(D(2016, 9, 13), "A", "C", sacks=(20, 1), line=2),
            raw_row(D(2016, 9, 15), "D", "A", sacks=(1, 30), line=3),
            raw_row(D(2016, 9, 27), "B", "C", line=4)]
    _, form = _form(spark, rows)
    got = {r["week"]: (r["sacks"], r["games_before"])
           for r in form.filter(F.col("team") == "A").collect()}
    assert got == {1: (None, 0), 2: (10.0, 1), 3: (20.0, 3), 4: (20.0, 3)}


def test_later_games_never_change_earlier_form(spark):
    base = [raw_row(D(2016, 9, 8) + dt.timedelta(days=7 * k), h, a, sacks=(k, k + 1), line=i)
            for i, (k, h, a) in enumerate([(0, "A", "B"), (0, "C", "D"), (1, "A", "C"), (1, "B", "D"),
                                           (2, "A", "D"), (2, "B", "C"), (3, "B", "A"), (3, "D", "C")])]
    _, full = _form(spark, base)
    cut_week = 2
    _, part = _form(spark, base[:4] + [raw_row(D(2016, 9, 22), "A", "D", sacks=(9, 9), line=99)])
    key = ["league", "season", "team", "week"]
    a = {tuple(r[k] for k in key): r for r in full.filter(F.col("week") <= cut_week).collect()}
    b = {tuple(r[k] for k in key): r for r in part.filter(F.col("week") <= cut_week).collect()}
    assert a == b


def test_swapping_sides_negates_every_differential(spark):
    games = [("A", "B"), ("C", "D"), ("A", "C"), ("B", "D"), ("A", "D"), ("B", "C")]
    rows = [raw_row(D(2016, 9, 8) + dt.timedelta(days=7 * (i // 2)), h, a, sacks=(i, 5 - i), line=i)
            for i, (h, a) in enumerate(games)]
    swapped = [raw_row(D(2016, 9, 8) + dt.timedelta(days=7 * (i // 2)), a, h, sacks=(5 - i, i), line=i,
                       vegas=f"{h} -3")
               for i, (h, a) in enumerate(games)]
    w1, f1 = _form(spark, rows)
    w2, f2 = _form(spark, swapped)
    m1 = {(r["game_date"], r["home_team"]): r for r in mu.matchup_features(w1, f1, None).collect()}
    m2 = {(r["game_date"], r["away_team"]): r for r in mu.matchup_features(w2, f2, None).collect()}
    assert m1.keys() == m2.keys()
    for k, r in m1.items():
        for d in ("sack_diff", "poss_diff"):
            x, y = r[d], m2[k][d]
            assert (x is None and y is None) or abs(x + y) < 1e-12


def test_played_row_beats_placeholder_and_newer_export_wins(spark):
    t1, t2 = dt.datetime(2016, 10, 1), dt.datetime(2016, 10, 8)
    rows = [raw_row(D(2016, 10, 2), "A", "B", placeholder=True, export="w4", at=t1, line=3),
            raw_row(D(2016, 10, 2), "A", "B", hs=10, export="w5", at=t2, line=3),
            raw_row(D(2016, 10, 2), "A", "B", placeholder=True, export="w6", at=t2, line=9),
            raw_row(D(2016, 10, 2), "A", "B", hs=14, export="w3", at=t1, line=7),
            raw_row(D(2016, 10, 9), "A", "C", placeholder=True, export="w5", at=t2, line=4)]
    games = {r["away_team"]: r for r in gx.clean_games(raw_frame(spark, rows)).collect()}
    assert games["B"]["played"] and games["B"]["home_score"] == 10
    assert not games["C"]["played"] and games["C"]["home_score"] is None
    assert games["C"]["home_line"] == -3.0 and games["C"]["home_poss_share"] is None


def test_rejects_carry_their_reason(spark):
    header = ("e1", dt.datetime(2016, 1, 1), 1, "lg1") + tuple(RAW_GAME_FIELDS)
    rows = [header, raw_row("2016-13-45", "A", "B", line=2), raw_row(D(2016, 9, 8), " ", "B", line=3),
            raw_row(D(2016, 9, 8), "A", "B", line=4)]
    got = {r["line_no"]: r["reason"] for r in gx.export_rejects(raw_frame(spark, rows)).collect()}
    assert got == {1: "header", 2: "bad_date", 3: "missing_team"}
