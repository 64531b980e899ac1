"""Builders of raw export rows for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from sideline.schema import RAW_GAME_FIELDS

RAW_COLUMNS = ("export_file", "exported_at", "line_no", "league") + RAW_GAME_FIELDS
RAW_SCHEMA = ", ".join(
    ["export_file string", "exported_at timestamp", "line_no int", "league string"]
    + [f"{f} string" for f in RAW_GAME_FIELDS])


def raw_row(game_date, home, away, *, league="lg1", export="e1.csv", at=None, line=1,
            hs=21, as_=17, sacks=(2, 3), vegas=None, placeholder=False, poss=("30:00", "30:00")):
    """One exported line; ``placeholder`` gives the zero-filled row of an unplayed game."""
    at = at or dt.datetime(2016, 12, 1, 12, 0, 0)
    vegas = vegas if vegas is not None else f"{home} -3"
    if placeholder:
        vals = dict(home_score="0", away_score="0", home_oyds="0", away_oyds="0", home_rush="0",
                    away_rush="0", hrush_att="0", arush_att="0", home_sack="0", away_sack="0",
                    hsack_yds="0", asack_yds="0", home_pass="0", away_pass="0",
                    hpass_tot="0-0-0-0-0", apass_tot="0-0-0-0-0", home_turn="0", away_turn="0",
                    home_pens="0", away_pens="0", hpens_yds="0", apens_yds="0", home_third="0",
                    away_third="0", home_four="0", away_four="0", home_poss="00:00", away_poss="00:00")
    else:
        vals = dict(home_score=str(hs), away_score=str(as_), home_oyds="300", away_oyds="280",
                    home_rush="100", away_rush="90", hrush_att="25", arush_att="20",
                    home_sack=str(sacks[0]), away_sack=str(sacks[1]), hsack_yds="10", asack_yds="15",
                    home_pass="200", away_pass="190", hpass_tot="20-30-210-1-1",
                    apass_tot="18-31-neg5-2-0", home_turn="1", away_turn="2", home_pens="5",
                    away_pens="6", hpens_yds="40", apens_yds="50", home_third="0.4",
                    away_third="nan", home_four="", away_four="0.5", home_poss=poss[0],
                    away_poss=poss[1])
    vals.update(game_date=str(game_date), home_team=home, away_team=away, vegasline=vegas,
                overunder="44.5")
    return (export, at, line, league) + tuple(vals[f] for f in RAW_GAME_FIELDS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
