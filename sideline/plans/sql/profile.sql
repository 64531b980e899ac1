-- The training differentials and margin as (row, column, value), NULLs left out.
xrows AS (SELECT row_number() OVER () AS rid, * FROM training),
xlong AS (
  SELECT rid, name, v FROM (
    SELECT rid, sack_diff, sack_ydiff, pens_diff, poss_diff, third_diff, turn_diff, pass_diff,
           rush_diff, fourth_diff, margin::DOUBLE AS margin FROM xrows)
  UNPIVOT (v FOR name IN (sack_diff, sack_ydiff, pens_diff, poss_diff, third_diff, turn_diff,
                          pass_diff, rush_diff, fourth_diff, margin))
),
xnames AS (
  SELECT unnest(['sack_diff', 'sack_ydiff', 'pens_diff', 'poss_diff', 'third_diff', 'turn_diff',
                 'pass_diff', 'rush_diff', 'fourth_diff', 'margin']) AS name
),
xstats AS (
  SELECT name, count(*) AS n, avg(v) AS mean, min(v) AS lo, max(v) AS hi FROM xlong GROUP BY name
),
xmoments AS (
  SELECT l.name, any_value(s.n) AS n, any_value(s.mean) AS mean,
    avg(power(l.v - s.mean, 2)) AS m2, avg(power(l.v - s.mean, 3)) AS m3, avg(power(l.v - s.mean, 4)) AS m4
  FROM xlong l JOIN xstats s USING (name) GROUP BY l.name
)
