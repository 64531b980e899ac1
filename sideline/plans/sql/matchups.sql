-- Home form minus away form at the game's week.
matchups AS (
  SELECT w.league, w.season, w.game_date, w.home_team, w.away_team, w.week, w.played, w.home_line,
    w.home_score, w.away_score,
    h.sacks - a.sacks AS sack_diff, h.sack_yds - a.sack_yds AS sack_ydiff, h.pen_yds - a.pen_yds AS pens_diff,
    h.poss_share - a.poss_share AS poss_diff, h.third_rate - a.third_rate AS third_diff,
    h.turnovers - a.turnovers AS turn_diff, h.pass_ypa - a.pass_ypa AS pass_diff,
    h.rush_ypc - a.rush_ypc AS rush_diff, h.fourth_rate - a.fourth_rate AS fourth_diff
  FROM weeks w
  LEFT JOIN form h ON h.league = w.league AND h.season = w.season AND h.team = w.home_team AND h.week = w.week
  LEFT JOIN form a ON a.league = w.league AND a.season = w.season AND a.team = w.away_team AND a.week = w.week
)
