"""Column expressions that turn scraped text into typed values.

Every function takes and returns a ``Column`` so the work stays inside
whole-stage code generation; nothing here calls back into Python.
Spark 4 runs with ANSI semantics, so all casts and divisions use the
``try_`` forms and bad text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def null_double() -> Column:
    return F.lit(None).cast("double")

# cmp-att-yds-td-int; the yards field may carry a sign written as "neg",
# "-" or "--" (the packing dash followed by a minus).
_PASS_LINE = r"^\s*(\d+)-(\d+)-(neg|-+)?(\d+)-(\d+)-(\d+)\s*$"
# att-yds-td as on a box-score page; yards may be negative ("25--3-0").
_RUSH_LINE = r"^\s*(\d+)-(neg|-+)?(\d+)-(\d+)\s*$"
# count-yards, with an optional sign on the yards.
_COUNT_YARDS = r"^\s*(\d+)-(neg|-+)?(\d+)\s*$"
# made-attempts
_MADE_ATT = r"^\s*(\d+)-(\d+)\s*$"
_CLOCK = r"^\s*(\d+):(\d{2})\s*$"


def to_int(c: Column) -> Column:
    """Integer text to int; anything else (empty, 'nan', words) is NULL."""
    return F.trim(c).try_cast("int")


def to_double(c: Column) -> Column:
    """Decimal text to double; 'nan', empty and bad text become NULL."""
    return F.nanvl(F.trim(c).try_cast("double"), null_double())


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, null_double())


def iso_date(c: Column) -> Column:
    """Strict yyyy-MM-dd text to a date, NULL otherwise."""
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def long_date(c: Column) -> Column:
    """'Sunday Sep 13, 2015' (weekday optional) to a date."""
    body = F.regexp_extract(c, r"([A-Z][a-z]{2})[a-z]* +(\d{1,2}), +(\d{4})", 0)
    norm = F.regexp_replace(body, r"^([A-Z][a-z]{2})[a-z]* +", "$1 ")
    return F.when(body != "", F.try_to_date(norm, "MMM d, yyyy"))


def season_of(d: Column) -> Column:
    """Season year: August to December belong to their year, January to July to the year before."""
    return F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1)


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def _signed(sign: Column, digits: Column) -> Column:
    n = digits.try_cast("int")
    return F.when(sign != "", -n).otherwise(n)


def pass_line(c: Column) -> Column:
    """'cmp-att-yds-td-int' to a struct; negative yards as negN, -N or --N."""
    return F.struct(
        _group(c, _PASS_LINE, 1).try_cast("int").alias("cmp"),
        _group(c, _PASS_LINE, 2).try_cast("int").alias("att"),
        _signed(_group(c, _PASS_LINE, 3), _group(c, _PASS_LINE, 4)).alias("yds"),
        _group(c, _PASS_LINE, 5).try_cast("int").alias("td"),
        _group(c, _PASS_LINE, 6).try_cast("int").alias("int"),
    )


def rush_line(c: Column) -> Column:
    """'att-yds-td' to a struct; a dash before the yards makes them negative."""
    return F.struct(
        _group(c, _RUSH_LINE, 1).try_cast("int").alias("att"),
        _signed(_group(c, _RUSH_LINE, 2), _group(c, _RUSH_LINE, 3)).alias("yds"),
        _group(c, _RUSH_LINE, 4).try_cast("int").alias("td"),
    )


def count_yards(c: Column) -> Column:
    """'n-yds' (sacks, penalties) to a struct of two ints."""
    return F.struct(
        _group(c, _COUNT_YARDS, 1).try_cast("int").alias("n"),
        _signed(_group(c, _COUNT_YARDS, 2), _group(c, _COUNT_YARDS, 3)).alias("yds"),
    )


def conversion_rate(c: Column) -> Column:
    """'made-att' to made / att; NULL on zero attempts or bad text."""
    made = _group(c, _MADE_ATT, 1).try_cast("double")
    att = _group(c, _MADE_ATT, 2).try_cast("double")
    return F.when(att > 0, made / att)


def clock_seconds(c: Column) -> Column:
    """'MM:SS' to seconds; minutes may exceed 59 in overtime sums."""
    mm = _group(c, _CLOCK, 1).try_cast("int")
    ss = _group(c, _CLOCK, 2).try_cast("int")
    return mm * 60 + ss


def share(own: Column, other: Column) -> Column:
    """own / (own + other), NULL when both are zero or either is NULL."""
    total = own + other
    return F.when(total != 0, own.cast("double") / total)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den)


def line_points(text: Column) -> Column:
    """The unsigned points of a line: the absolute value of its last token."""
    last = F.element_at(F.split(F.trim(text), r"\s+"), -1)
    return F.abs(to_double(last))


def line_favourite(text: Column) -> Column:
    """The text before a line's last token: the favourite's name."""
    return F.trim(F.regexp_replace(F.trim(text), r"\s*\S+$", ""))


def home_relative_line(text: Column, home: Column, away: Column,
                       same_name=None, is_pick: Column | None = None) -> Column:
    """Read '<favourite> <points>' as a home-relative line.

    Negative when the named favourite is the home team, positive when it is
    the away team, NULL when it names neither.  ``is_pick`` marks texts that
    mean an even line (0).  ``same_name(a, b)`` decides whether two team
    names match; by default trimmed, case-insensitive equality.
    """
    if same_name is None:
        def same_name(a, b):
            return F.lower(F.trim(a)) == F.lower(F.trim(b))
    if is_pick is None:
        is_pick = F.lower(F.trim(text)) == "pick"
    fav = line_favourite(text)
    pts = line_points(text)
    return (
        F.when(is_pick, F.lit(0.0))
        .when(same_name(fav, home), -pts)
        .when(same_name(fav, away), pts)
        .otherwise(null_double())
    )
