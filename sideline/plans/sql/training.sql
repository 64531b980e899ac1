-- Same-game differentials of played games before the cutoff, NULL sides filled with 0.
training AS (
  SELECT league, season, game_date, home_team, away_team,
    coalesce(home_sacks - away_sacks, 0)::DOUBLE AS sack_diff,
    coalesce(home_sack_yds - away_sack_yds, 0)::DOUBLE AS sack_ydiff,
    coalesce(home_pen_yds - away_pen_yds, 0)::DOUBLE AS pens_diff,
    coalesce(home_poss_share - away_poss_share, 0) AS poss_diff,
    coalesce(home_third_rate - away_third_rate, 0) AS third_diff,
    coalesce(home_turnovers - away_turnovers, 0)::DOUBLE AS turn_diff,
    coalesce(CASE WHEN home_pass_att <> 0 THEN home_pass_yds / home_pass_att END
             - CASE WHEN away_pass_att <> 0 THEN away_pass_yds / away_pass_att END, 0) AS pass_diff,
    coalesce(CASE WHEN home_rush_att <> 0 THEN home_rush_yds / home_rush_att END
             - CASE WHEN away_rush_att <> 0 THEN away_rush_yds / away_rush_att END, 0) AS rush_diff,
    coalesce(home_fourth_rate - away_fourth_rate, 0) AS fourth_diff,
    (home_score > away_score)::INT AS win, away_score - home_score AS margin
  FROM games
  WHERE played AND game_date < DATE '{cutoff}' AND home_score IS NOT NULL AND away_score IS NOT NULL
)
