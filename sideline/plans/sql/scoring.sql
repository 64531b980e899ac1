-- A stored linear model applied to the matchups after its training cutoff.
model AS (
  SELECT model_id, kind, trained_through, feature, any_value(coef) AS coef, any_value(center) AS center,
         any_value(scale) AS scale, any_value(intercept) AS intercept
  FROM saved_models WHERE model_id = {model_id} GROUP BY ALL
),
scored AS (
  SELECT mt.league, mt.season, mt.game_date, mt.home_team, mt.away_team, mt.week, mt.home_line,
    any_value(md.model_id) AS model_id, any_value(md.kind) AS kind,
    any_value(md.intercept) + sum(md.coef * (coalesce(CASE md.feature
        WHEN 'sack_diff' THEN mt.sack_diff WHEN 'sack_ydiff' THEN mt.sack_ydiff
        WHEN 'pens_diff' THEN mt.pens_diff WHEN 'poss_diff' THEN mt.poss_diff
        WHEN 'third_diff' THEN mt.third_diff WHEN 'turn_diff' THEN mt.turn_diff
        WHEN 'pass_diff' THEN mt.pass_diff WHEN 'rush_diff' THEN mt.rush_diff
        WHEN 'fourth_diff' THEN mt.fourth_diff END, 0) - md.center)
      / (CASE WHEN md.scale IS NULL OR NOT (isfinite(md.scale) OR isinf(md.scale)) OR md.scale = 0
              THEN 1 ELSE md.scale END)) AS raw_score
  FROM matchups mt CROSS JOIN model md
  WHERE mt.week >= 5 AND mt.game_date > md.trained_through
    AND NOT (mt.sack_diff IS NULL AND mt.sack_ydiff IS NULL AND mt.pens_diff IS NULL
             AND mt.poss_diff IS NULL AND mt.third_diff IS NULL AND mt.turn_diff IS NULL
             AND mt.pass_diff IS NULL AND mt.rush_diff IS NULL AND mt.fourth_diff IS NULL)
  GROUP BY mt.league, mt.season, mt.game_date, mt.home_team, mt.away_team, mt.week, mt.home_line
),
probs AS (
  SELECT *, CASE WHEN kind = 'logistic' THEN 1 / (1 + exp(-raw_score)) END AS prob_home_win FROM scored
),
spreads AS (
  SELECT *, CASE WHEN round(prob_home_win, 6) < 0.5 THEN 0.5 ELSE -0.5 END
    * (1 + len(list_filter([{ladder}],
        lambda t: t <= CASE WHEN round(prob_home_win, 6) < 0.5 THEN round(1 - round(prob_home_win, 6), 6)
                       ELSE round(prob_home_win, 6) END))) AS predicted_spread
  FROM probs WHERE prob_home_win IS NOT NULL
),
covers AS (
  SELECT league, game_date, home_team, away_team, home_line AS c_line,
    (home_score + home_line > away_score)::INT AS covered, (home_score + home_line = away_score) AS push
  FROM games WHERE played AND home_line IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
),
backtest AS (
  SELECT s.model_id, s.league, s.season, s.game_date, s.home_team, s.away_team, c.c_line AS home_line,
    s.prob_home_win, s.predicted_spread,
    CASE WHEN s.predicted_spread > c.c_line THEN 0 ELSE 1 END AS pick, c.covered, c.push,
    ((CASE WHEN s.predicted_spread > c.c_line THEN 0 ELSE 1 END) = c.covered)::INT AS hit
  FROM spreads s JOIN covers c USING (league, game_date, home_team, away_team)
)
