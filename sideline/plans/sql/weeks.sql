-- Week numbers: 1 + Tuesdays from the season's first game date to the game date; overrides win.
firsts AS (
  SELECT league, season, min(game_date) AS first_date FROM games GROUP BY league, season
),
overrides AS (
  SELECT league, season, game_date, any_value(week) AS override_week
  FROM week_overrides GROUP BY league, season, game_date
),
weeks AS (
  SELECT g.*, coalesce(o.override_week,
    (date_diff('day', f.first_date - (CASE WHEN (isodow(f.first_date) + 5) % 7 = 0 THEN 7
                                           ELSE (isodow(f.first_date) + 5) % 7 END)::INT,
               g.game_date) // 7 + 1)::INT) AS week
  FROM games g JOIN firsts f USING (league, season)
  LEFT JOIN overrides o USING (league, season, game_date)
)
