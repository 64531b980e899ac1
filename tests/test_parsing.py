"""Boundary cases of the column expressions, on small rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sideline.functions import parsing as P
from sideline.functions.ladder import pick_side, prob_to_spread
from sideline.operators.weeks import week_number


def one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()]


def test_ladder_boundaries(spark):
    probs = [(0.5,), (0.513,), (0.6,), (0.4,), (0.998,), (0.0,), (1.0,), (0.487,), (None,)]
    got = one(spark, prob_to_spread(F.col("p")), "p double", *probs)
    assert got == [-0.5, -1.0, -3.0, 3.0, -16.5, 16.5, -16.5, 1.0, None]


def test_ladder_is_symmetric_and_never_zero(spark):
    grid = [(i / 1000,) for i in range(0, 1001)]
    rows = spark.createDataFrame(grid, "p double").select(
        "p", prob_to_spread(F.col("p")).alias("s"), prob_to_spread(1 - F.col("p")).alias("m")).collect()
    for r in rows:
        assert r["s"] != 0 and 0.5 <= abs(r["s"]) <= 16.5
        if abs(r["p"] - 0.5) > 1e-9:
            assert r["s"] == -r["m"]


def test_week_numbers(spark):
    start = dt.date(2016, 9, 8)  # a Thursday
    rows = [(start, dt.date(2016, 9, 12)), (start, dt.date(2016, 9, 13)), (start, dt.date(2016, 10, 9)),
            (dt.date(2016, 9, 6), dt.date(2016, 9, 6)), (start, dt.date(2017, 2, 5))]
    got = one(spark, week_number(F.col("a"), F.col("b")), "a date, b date", *rows)
    assert got == [1, 2, 5, 2, 22]


def test_pass_line_negative_yards(spark):
    rows = [("3-9-neg7-0-1",), ("3-9--7-0-1",), ("15-23---10-0-0",), ("3-9-7-0-1",), ("junk",)]
    got = one(spark, P.pass_line(F.col("s"))["yds"], "s string", *rows)
    assert got == [-7, -7, -10, 7, None]


def test_conversion_rate_and_possession(spark):
    assert one(spark, P.conversion_rate(F.col("s")), "s string", ("0-0",), ("3-4",)) == [None, 0.75]
    shares = one(spark, P.share(P.clock_seconds(F.col("a")), P.clock_seconds(F.col("b"))),
                 "a string, b string", ("33:00", "36:00"), ("00:00", "00:00"))
    assert shares[0] == pytest.approx(33 / 69) and shares[1] is None


def test_home_relative_line(spark):
    rows = [("A -3", "A", "B"), ("B -3", "A", "B"), ("B 3", "A", "B"), ("Pick", "A", "B"),
            (" a  -3.5", "A", "B"), ("C -3", "A", "B")]
    got = one(spark, P.home_relative_line(F.col("t"), F.col("h"), F.col("a")),
              "t string, h string, a string", *rows)
    assert got == [-3.0, 3.0, 3.0, 0.0, -3.5, None]


def test_text_to_numbers(spark):
    assert one(spark, P.to_double(F.col("s")), "s string", ("nan",), ("",), ("0.25",)) == [None, None, 0.25]
    assert one(spark, P.to_int(F.col("s")), "s string", (" 12",), ("x",)) == [12, None]


def test_long_dates(spark):
    got = one(spark, P.long_date(F.col("s")), "s string", ("Sunday Sep 13, 2015",),
              ("Thursday Sep 8, 2016",), ("garbage",))
    assert got == [dt.date(2015, 9, 13), dt.date(2016, 9, 8), None]


def test_pick_rule(spark):
    got = one(spark, pick_side(F.col("s"), F.col("l")), "s double, l double",
              (-3.0, -3.0), (-2.0, -3.0), (-4.0, -3.0), (1.0, None))
    assert got == [1, 0, 1, None]
