-- The pick sheet: each league's latest season and week, every game of that week scored.
latest AS (SELECT league, max(season) AS season FROM weeks GROUP BY league),
lastweek AS (
  SELECT w.league, w.season, max(w.week) AS week FROM weeks w JOIN latest USING (league, season)
  GROUP BY w.league, w.season
),
sheet_scored AS (
  SELECT mt.league, mt.season, mt.week, mt.game_date, mt.home_team, mt.away_team, mt.home_line,
    any_value(md.kind) AS kind,
    any_value(md.intercept) + sum(md.coef * (coalesce(CASE md.feature
        WHEN 'sack_diff' THEN mt.sack_diff WHEN 'sack_ydiff' THEN mt.sack_ydiff
        WHEN 'pens_diff' THEN mt.pens_diff WHEN 'poss_diff' THEN mt.poss_diff
        WHEN 'third_diff' THEN mt.third_diff WHEN 'turn_diff' THEN mt.turn_diff
        WHEN 'pass_diff' THEN mt.pass_diff WHEN 'rush_diff' THEN mt.rush_diff
        WHEN 'fourth_diff' THEN mt.fourth_diff END, 0) - md.center)
      / (CASE WHEN md.scale IS NULL OR NOT (isfinite(md.scale) OR isinf(md.scale)) OR md.scale = 0
              THEN 1 ELSE md.scale END)) AS raw_score
  FROM matchups mt JOIN lastweek lw ON mt.league = lw.league AND mt.season = lw.season
    AND mt.week = lw.week
  CROSS JOIN model md
  WHERE NOT (mt.sack_diff IS NULL AND mt.sack_ydiff IS NULL AND mt.pens_diff IS NULL
             AND mt.poss_diff IS NULL AND mt.third_diff IS NULL AND mt.turn_diff IS NULL
             AND mt.pass_diff IS NULL AND mt.rush_diff IS NULL AND mt.fourth_diff IS NULL)
  GROUP BY mt.league, mt.season, mt.week, mt.game_date, mt.home_team, mt.away_team, mt.home_line
),
sheet_probs AS (
  SELECT *, CASE WHEN kind = 'logistic' THEN 1 / (1 + exp(-raw_score)) END AS prob_home_win
  FROM sheet_scored
),
sheet AS (
  SELECT league, season, week, game_date, home_team, away_team, home_line, prob_home_win,
    CASE WHEN prob_home_win IS NULL THEN NULL
         WHEN round(prob_home_win, 6) < 0.5 THEN 0.5 ELSE -0.5 END
    * (1 + len(list_filter([{ladder}],
        lambda t: t <= CASE WHEN round(prob_home_win, 6) < 0.5 THEN round(1 - round(prob_home_win, 6), 6)
                            ELSE round(prob_home_win, 6) END))) AS predicted_spread
  FROM sheet_probs
)
