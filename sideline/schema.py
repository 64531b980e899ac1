"""Column names of the canonical games table and of the raw export rows."""

from __future__ import annotations

GAME_KEY = ("league", "game_date", "home_team", "away_team")

# Raw export field names per side, keyed by the canonical stat they carry.
RAW_SIDE_FIELDS = {
    "score": ("home_score", "away_score"),
    "total_yds": ("home_oyds", "away_oyds"),
    "rush_yds": ("home_rush", "away_rush"),
    "rush_att": ("hrush_att", "arush_att"),
    "sacks": ("home_sack", "away_sack"),
    "sack_yds": ("hsack_yds", "asack_yds"),
    "net_pass_yds": ("home_pass", "away_pass"),
    "pass_tot": ("hpass_tot", "apass_tot"),
    "turnovers": ("home_turn", "away_turn"),
    "pens": ("home_pens", "away_pens"),
    "pen_yds": ("hpens_yds", "apens_yds"),
    "third_rate": ("home_third", "away_third"),
    "fourth_rate": ("home_four", "away_four"),
    "poss": ("home_poss", "away_poss"),
}

RAW_SHARED_FIELDS = ("game_date", "home_team", "away_team", "vegasline", "overunder")

# All 33 game fields of an export row.
RAW_GAME_FIELDS = RAW_SHARED_FIELDS + tuple(
    f for pair in RAW_SIDE_FIELDS.values() for f in pair)

# Per-side canonical stats, in table order, with their Spark types.
SIDE_STATS = (
    ("score", "int"), ("total_yds", "int"), ("rush_yds", "int"), ("rush_att", "int"),
    ("sacks", "int"), ("sack_yds", "int"), ("net_pass_yds", "int"),
    ("pass_cmp", "int"), ("pass_att", "int"), ("pass_yds", "int"), ("pass_td", "int"),
    ("pass_int", "int"), ("turnovers", "int"), ("pens", "int"), ("pen_yds", "int"),
    ("third_rate", "double"), ("fourth_rate", "double"), ("poss_secs", "int"),
    ("poss_share", "double"),
)
SIDE_STAT_NAMES = tuple(n for n, _ in SIDE_STATS)

GAME_HEAD = ("league", "season", "game_date", "home_team", "away_team", "played",
             "home_line", "total_line")

GAME_COLUMNS = GAME_HEAD + tuple(f"home_{n}" for n in SIDE_STAT_NAMES) + tuple(
    f"away_{n}" for n in SIDE_STAT_NAMES)

GAME_TYPES = dict(
    [("league", "string"), ("season", "int"), ("game_date", "date"),
     ("home_team", "string"), ("away_team", "string"), ("played", "boolean"),
     ("home_line", "double"), ("total_line", "double")]
    + [(f"{side}_{n}", t) for side in ("home", "away") for n, t in SIDE_STATS])

# Form stats averaged per team, and the differential each one feeds.
FORM_STATS = ("sacks", "sack_yds", "pen_yds", "poss_share", "third_rate",
              "turnovers", "pass_ypa", "rush_ypc", "fourth_rate")
DIFF_OF_STAT = (
    ("sack_diff", "sacks"), ("sack_ydiff", "sack_yds"), ("pens_diff", "pen_yds"),
    ("poss_diff", "poss_share"), ("third_diff", "third_rate"),
    ("turn_diff", "turnovers"), ("pass_diff", "pass_ypa"), ("rush_diff", "rush_ypc"),
    ("fourth_diff", "fourth_rate"),
)
DIFFS = tuple(d for d, _ in DIFF_OF_STAT)
# The same differentials with yards per game in place of yards per play, as the networks use them.
YARDS_OF_STAT = tuple((d, {"pass_diff": "net_pass_yds", "rush_diff": "rush_yds"}.get(d, s))
                      for d, s in DIFF_OF_STAT)

# Volume and yardage stats of a team's form.
VOLUME_STATS = ("rush_att", "total_yds", "pass_att", "sacks", "sack_yds", "poss_share", "third_rate",
                "turnovers", "net_pass_yds", "rush_yds")

# Feature sets of the prediction recipes.
EFF9 = DIFFS
EFF8 = DIFFS[:8]
VOL8 = ("rush_attempt_diff", "turn_diff", "yards_diff", "third_diff", "sack_diff",
        "sack_ydiff", "poss_diff", "p_attempt_diff")

# Volume differentials and the per-game stat each one compares.
VOL_OF_STAT = (
    ("rush_attempt_diff", "rush_att"), ("turn_diff", "turnovers"), ("yards_diff", "total_yds"),
    ("third_diff", "third_rate"), ("sack_diff", "sacks"), ("sack_ydiff", "sack_yds"),
    ("poss_diff", "poss_share"), ("p_attempt_diff", "pass_att"),
)
