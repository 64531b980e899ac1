"""DuckDB reference SQL for the queries whose result plain SQL can state.

The tests run these over the same Parquet tables (registered as views under
their table names) and compare with the Spark jobs.  Shared steps live in
fragment files (a list of CTEs each); every query is those fragments
followed by its own final SELECT.
"""

from __future__ import annotations

from importlib import resources

GAME_FIELDS = (
    "league, season, game_date, home_team, away_team, played, home_line, total_line, "
    "home_score, home_total_yds, home_rush_yds, home_rush_att, home_sacks, home_sack_yds, "
    "home_net_pass_yds, home_pass_cmp, home_pass_att, home_pass_yds, home_pass_td, home_pass_int, "
    "home_turnovers, home_pens, home_pen_yds, home_third_rate, home_fourth_rate, home_poss_secs, "
    "home_poss_share, away_score, away_total_yds, away_rush_yds, away_rush_att, away_sacks, "
    "away_sack_yds, away_net_pass_yds, away_pass_cmp, away_pass_att, away_pass_yds, away_pass_td, "
    "away_pass_int, away_turnovers, away_pens, away_pen_yds, away_third_rate, away_fourth_rate, "
    "away_poss_secs, away_poss_share")

LADDER = ("0.513, 0.525, 0.535, 0.545, 0.594, 0.643, 0.658, 0.673, 0.681, 0.690, 0.707, 0.724, "
          "0.752, 0.781, 0.791, 0.802, 0.807, 0.811, 0.836, 0.860, 0.871, 0.882, 0.885, 0.887, "
          "0.893, 0.900, 0.924, 0.949, 0.956, 0.963, 0.981, 0.998")

FINAL = {
    "ingest_game_exports": (["games"], f"SELECT {GAME_FIELDS} FROM games"),
    "export_row_rejects": (["games"], "SELECT export_file, line_no, reason FROM rejects "
                                      "WHERE reason IS NOT NULL GROUP BY ALL"),
    "season_weeks": (["games", "weeks"], "SELECT league, season, game_date, home_team, away_team, "
                                         "played, week FROM weeks"),
    "latest_week_games": (["games", "weeks"],
                          "SELECT league, season, game_date, home_team, away_team, played, week "
                          "FROM weeks QUALIFY week = max(week) OVER (PARTITION BY league, season)"),
    "season_date_span": (["games"], "SELECT league, season, min(game_date) AS first_date, "
                                    "max(game_date) AS last_date, count(*) AS games, "
                                    "count(*) FILTER (WHERE played) AS played_games "
                                    "FROM games GROUP BY league, season"),
    "distinct_teams": (["games"], "SELECT league, team, count(*) AS games FROM ("
                                  "SELECT league, home_team AS team FROM games UNION ALL "
                                  "SELECT league, away_team FROM games) GROUP BY league, team"),
    "team_games": (["games", "weeks", "form"], "SELECT * FROM team_games"),
    "team_form": (["games", "weeks", "form"], "SELECT * FROM form"),
    "team_means_at_week": (["games", "weeks", "form"],
                           "SELECT f.* FROM form f JOIN max_weeks m USING (league, season) "
                           "WHERE f.week = m.max_week"),
    "matchup_features": (["games", "weeks", "form", "matchups"],
                         "SELECT * FROM matchups WHERE week >= 5"),
    "training_differentials": (["games", "training"], "SELECT * FROM training"),
    "cover_outcomes": (["games"], "SELECT league, game_date, home_team, away_team, home_line, "
                                  "away_score - home_score AS margin, "
                                  "(home_score + home_line > away_score)::INT AS covered, "
                                  "(home_score + home_line = away_score) AS push FROM games "
                                  "WHERE played AND home_line IS NOT NULL AND home_score IS NOT NULL "
                                  "AND away_score IS NOT NULL"),
    "chronological_games": (["games"], "SELECT row_number() OVER (ORDER BY game_date, league, "
                                       "home_team, away_team)::INT AS rank, league, game_date, "
                                       "home_team, away_team, played, home_score, away_score "
                                       "FROM games ORDER BY rank LIMIT 20"),
    "score_saved_model": (["games", "weeks", "form", "matchups", "scoring"],
                          "SELECT model_id, league, season, game_date, home_team, away_team, week, "
                          "raw_score, prob_home_win FROM probs"),
    "ladder_spreads": (["games", "weeks", "form", "matchups", "scoring"],
                       "SELECT model_id, league, game_date, home_team, away_team, prob_home_win, "
                       "predicted_spread FROM spreads"),
    "backtest_saved_model": (["games", "weeks", "form", "matchups", "scoring"],
                             "SELECT * FROM backtest"),
    "backtest_summary": (["games", "weeks", "form", "matchups", "scoring"],
                         "SELECT model_id, league, season, count(*) AS games, sum(hit) AS hits, "
                         "count(*) FILTER (WHERE push) AS pushes, count(*) FILTER (WHERE pick = 1) "
                         "AS home_picks, sum(hit) / count(*) AS hit_rate FROM backtest "
                         "GROUP BY GROUPING SETS ((model_id, league, season), (model_id))"),
    "correlation_matrix": (["games", "training", "profile"],
                           "SELECT p.a, p.b, coalesce(c.n, 0) AS n, c.r FROM "
                           "(SELECT x.name AS a, y.name AS b FROM xnames x CROSS JOIN xnames y) p "
                           "LEFT JOIN (SELECT x.name AS a, y.name AS b, count(*) AS n, "
                           "CASE WHEN count(*) >= 2 AND var_pop(x.v) > 0 AND var_pop(y.v) > 0 "
                           "THEN corr(x.v, y.v) END AS r "
                           "FROM xlong x JOIN xlong y USING (rid) GROUP BY x.name, y.name) c "
                           "USING (a, b)"),
    "shape_moments": (["games", "training", "profile"],
                      "SELECT name AS column, n, mean, "
                      "CASE WHEN m2 > 0 AND n >= 3 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) "
                      "END AS skewness, "
                      "CASE WHEN m2 > 0 AND n >= 4 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) "
                      "/ ((n - 2) * (n - 3)) END AS kurtosis FROM xmoments"),
    "histograms": (["games", "training", "profile"],
                   "SELECT s.name AS column, b.bin::INT AS bin, "
                   "s.lo + (b.bin - 1) * (s.hi - s.lo) / 10 AS low, "
                   "CASE WHEN b.bin = 10 THEN s.hi ELSE s.lo + b.bin * (s.hi - s.lo) / 10 END AS high, "
                   "count(l.v) AS count FROM xstats s CROSS JOIN range(1, 11) b(bin) "
                   "LEFT JOIN xlong l ON l.name = s.name AND b.bin = CASE WHEN s.hi = s.lo THEN 1 "
                   "ELSE least(greatest(floor((l.v - s.lo) / ((s.hi - s.lo) / 10))::INT + 1, 1), 10) END "
                   "GROUP BY ALL"),
    "scan_labeled_matrix": ([], "SELECT row_id, list_value(" + ", ".join(
        f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END" for c in (
            "rush_attempt_diff", "turn_diff", "yards_diff", "third_diff", "sack_diff",
            "sack_ydiff", "poss_diff", "p_attempt_diff")) + ") AS features, "
        "any_value(class) AS label FROM labeled_matrix GROUP BY ALL"),
}


GAME_TYPES = (
    [("league", "string"), ("season", "int"), ("game_date", "date"), ("home_team", "string"),
     ("away_team", "string"), ("played", "boolean"), ("home_line", "double"), ("total_line", "double")]
    + [(f"{side}_{n}", t) for side in ("home", "away") for n, t in (
        ("score", "int"), ("total_yds", "int"), ("rush_yds", "int"), ("rush_att", "int"),
        ("sacks", "int"), ("sack_yds", "int"), ("net_pass_yds", "int"), ("pass_cmp", "int"),
        ("pass_att", "int"), ("pass_yds", "int"), ("pass_td", "int"), ("pass_int", "int"),
        ("turnovers", "int"), ("pens", "int"), ("pen_yds", "int"), ("third_rate", "double"),
        ("fourth_rate", "double"), ("poss_secs", "int"), ("poss_share", "double"))])

DIFF_NAMES = ("sack_diff", "sack_ydiff", "pens_diff", "poss_diff", "third_diff", "turn_diff",
              "pass_diff", "rush_diff", "fourth_diff")

FINAL["column_levels"] = (["games"], (
    "SELECT t.variable, coalesce(l.levels, 0) AS levels, t.dtype, "
    "row_number() OVER (ORDER BY coalesce(l.levels, 0), t.variable)::INT AS rank "
    "FROM (VALUES " + ", ".join(f"('{c}', '{t}')" for c, t in GAME_TYPES) + ") t(variable, dtype) "
    "LEFT JOIN (SELECT variable, count(DISTINCT v) AS levels FROM (SELECT "
    + ", ".join(f"{c}::VARCHAR AS {c}" for c, _ in GAME_TYPES)
    + " FROM games) UNPIVOT (v FOR variable IN (" + ", ".join(c for c, _ in GAME_TYPES)
    + ")) GROUP BY variable) l USING (variable)"))
FINAL["weekly_pick_sheet"] = (["games", "weeks", "form", "matchups", "scoring", "sheet"], (
    "SELECT *, CASE WHEN predicted_spread IS NULL OR home_line IS NULL THEN NULL "
    "WHEN predicted_spread > home_line THEN 0 ELSE 1 END AS pick FROM sheet"))
FINAL["minmax_scores"] = (["games", "weeks", "form", "matchups", "scoring"], (
    "SELECT model_id, league, game_date, home_team, away_team, raw_score, "
    "CASE WHEN max(raw_score) OVER () > min(raw_score) OVER () THEN (raw_score - min(raw_score) OVER ()) "
    "/ (max(raw_score) OVER () - min(raw_score) OVER ()) END AS scaled FROM probs"))
FINAL["saved_model_metrics"] = (["games", "weeks", "form", "matchups", "scoring"], (
    "SELECT p.model_id, count(*) AS n, "
    "avg(((p.prob_home_win >= 0.5) = (g.home_score > g.away_score))::INT) AS accuracy, "
    "avg(power((g.home_score > g.away_score)::INT - p.prob_home_win, 2)) AS mse, "
    "CASE WHEN var_pop((g.home_score > g.away_score)::INT) > 0 THEN 1 - sum(power("
    "(g.home_score > g.away_score)::INT - p.prob_home_win, 2)) / (var_pop((g.home_score > "
    "g.away_score)::INT) * count(*)) END AS r2 "
    "FROM probs p JOIN games g USING (league, game_date, home_team, away_team) "
    "WHERE g.played AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL GROUP BY p.model_id"))
FINAL["standardize_features"] = (["games", "weeks", "form", "matchups", "training"], (
    "SELECT m.league, m.season, m.game_date, m.home_team, m.away_team, "
    + ", ".join(f"(coalesce(m.{d}, 0) - coalesce(s.m_{d}, 0)) / CASE WHEN coalesce(s.s_{d}, 0) = 0 "
                f"THEN 1 ELSE s.s_{d} END AS {d}" for d in DIFF_NAMES)
    + " FROM matchups m CROSS JOIN (SELECT "
    + ", ".join(f"avg({d}) AS m_{d}, stddev_pop({d}) AS s_{d}" for d in DIFF_NAMES)
    + " FROM training) s WHERE m.week >= 5 AND m.game_date >= DATE '{cutoff}'"))


def fragment(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle(name: str, cutoff: str = "2015-08-01", model_id: int = 101) -> str:
    parts, final = FINAL[name]
    ctes = [_strip_comments(fragment(p)).strip() for p in parts]
    head = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return (head + final).replace("{cutoff}", cutoff).replace("{model_id}", str(model_id)) \
        .replace("{ladder}", LADDER)


def all_oracles() -> dict[str, str]:
    return {name: oracle(name) for name in FINAL}
