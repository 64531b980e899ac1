-- Side-neutral team-games and point-in-time form over strictly earlier weeks.
team_games AS (
  SELECT league, season, game_date, week, 'home' AS side, home_team AS team, away_team AS opponent,
    home_score AS score, home_total_yds AS total_yds, home_rush_yds AS rush_yds, home_rush_att AS rush_att,
    home_sacks AS sacks, home_sack_yds AS sack_yds, home_net_pass_yds AS net_pass_yds,
    home_pass_cmp AS pass_cmp, home_pass_att AS pass_att, home_pass_yds AS pass_yds,
    home_pass_td AS pass_td, home_pass_int AS pass_int, home_turnovers AS turnovers, home_pens AS pens,
    home_pen_yds AS pen_yds, home_third_rate AS third_rate, home_fourth_rate AS fourth_rate,
    home_poss_secs AS poss_secs, home_poss_share AS poss_share,
    CASE WHEN home_pass_att <> 0 THEN home_pass_yds / home_pass_att END AS pass_ypa,
    CASE WHEN home_rush_att <> 0 THEN home_rush_yds / home_rush_att END AS rush_ypc
  FROM weeks WHERE played
  UNION ALL
  SELECT league, season, game_date, week, 'away', away_team, home_team,
    away_score, away_total_yds, away_rush_yds, away_rush_att, away_sacks, away_sack_yds, away_net_pass_yds,
    away_pass_cmp, away_pass_att, away_pass_yds, away_pass_td, away_pass_int, away_turnovers, away_pens,
    away_pen_yds, away_third_rate, away_fourth_rate, away_poss_secs, away_poss_share,
    CASE WHEN away_pass_att <> 0 THEN away_pass_yds / away_pass_att END,
    CASE WHEN away_rush_att <> 0 THEN away_rush_yds / away_rush_att END
  FROM weeks WHERE played
),
max_weeks AS (SELECT league, season, max(week) AS max_week FROM weeks GROUP BY league, season),
spine AS (
  SELECT t.league, t.season, t.team, unnest(range(1, m.max_week + 1))::INT AS week
  FROM (SELECT DISTINCT league, season, team FROM team_games) t JOIN max_weeks m USING (league, season)
),
form AS (
  SELECT s.league, s.season, s.team, s.week,
    (SELECT count(*) FROM team_games x WHERE x.league = s.league AND x.season = s.season
       AND x.team = s.team AND x.week < s.week) AS games_before,
    (SELECT avg(sacks) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS sacks,
    (SELECT avg(sack_yds) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS sack_yds,
    (SELECT avg(pen_yds) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS pen_yds,
    (SELECT avg(poss_share) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS poss_share,
    (SELECT avg(third_rate) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS third_rate,
    (SELECT avg(turnovers) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS turnovers,
    (SELECT avg(pass_ypa) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS pass_ypa,
    (SELECT avg(rush_ypc) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS rush_ypc,
    (SELECT avg(fourth_rate) FROM team_games x WHERE x.league = s.league AND x.season = s.season AND x.team = s.team AND x.week < s.week) AS fourth_rate
  FROM spine s
)
