-- Clean games from the raw export rows (DuckDB), used as the first CTE of the other queries.
typed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(game_date, '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(game_date, '%Y-%m-%d')::DATE END AS gd
  FROM game_rows r
),
flagged AS (
  SELECT *,
    (game_date = 'game_date' AND home_team = 'home_team' AND away_team = 'away_team'
     AND vegasline = 'vegasline' AND overunder = 'overunder' AND home_score = 'home_score'
     AND away_score = 'away_score' AND home_oyds = 'home_oyds' AND away_oyds = 'away_oyds'
     AND home_rush = 'home_rush' AND away_rush = 'away_rush' AND hrush_att = 'hrush_att'
     AND arush_att = 'arush_att' AND home_sack = 'home_sack' AND away_sack = 'away_sack'
     AND hsack_yds = 'hsack_yds' AND asack_yds = 'asack_yds' AND home_pass = 'home_pass'
     AND away_pass = 'away_pass' AND hpass_tot = 'hpass_tot' AND apass_tot = 'apass_tot'
     AND home_turn = 'home_turn' AND away_turn = 'away_turn' AND home_pens = 'home_pens'
     AND away_pens = 'away_pens' AND hpens_yds = 'hpens_yds' AND apens_yds = 'apens_yds'
     AND home_third = 'home_third' AND away_third = 'away_third' AND home_four = 'home_four'
     AND away_four = 'away_four' AND home_poss = 'home_poss' AND away_poss = 'away_poss')
      IS TRUE AS is_header
  FROM typed
),
rejects AS (
  SELECT export_file, line_no,
    CASE WHEN is_header THEN 'header'
         WHEN gd IS NULL THEN 'bad_date'
         WHEN coalesce(trim(home_team), '') = '' OR coalesce(trim(away_team), '') = '' THEN 'missing_team'
    END AS reason
  FROM flagged
),
parsed AS (
  SELECT export_file, exported_at, line_no, league, gd AS game_date, home_team, away_team,
    CASE WHEN month(gd) >= 8 THEN year(gd) ELSE year(gd) - 1 END AS season,
    vegasline, overunder,
    CASE WHEN regexp_full_match(trim(home_score), '-?\d+') THEN trim(home_score)::INT END AS h_score,
    CASE WHEN regexp_full_match(trim(away_score), '-?\d+') THEN trim(away_score)::INT END AS a_score,
    CASE WHEN regexp_full_match(trim(home_oyds), '-?\d+') THEN trim(home_oyds)::INT END AS h_total_yds,
    CASE WHEN regexp_full_match(trim(away_oyds), '-?\d+') THEN trim(away_oyds)::INT END AS a_total_yds,
    CASE WHEN regexp_full_match(trim(home_rush), '-?\d+') THEN trim(home_rush)::INT END AS h_rush_yds,
    CASE WHEN regexp_full_match(trim(away_rush), '-?\d+') THEN trim(away_rush)::INT END AS a_rush_yds,
    CASE WHEN regexp_full_match(trim(hrush_att), '-?\d+') THEN trim(hrush_att)::INT END AS h_rush_att,
    CASE WHEN regexp_full_match(trim(arush_att), '-?\d+') THEN trim(arush_att)::INT END AS a_rush_att,
    CASE WHEN regexp_full_match(trim(home_sack), '-?\d+') THEN trim(home_sack)::INT END AS h_sacks,
    CASE WHEN regexp_full_match(trim(away_sack), '-?\d+') THEN trim(away_sack)::INT END AS a_sacks,
    CASE WHEN regexp_full_match(trim(hsack_yds), '-?\d+') THEN trim(hsack_yds)::INT END AS h_sack_yds,
    CASE WHEN regexp_full_match(trim(asack_yds), '-?\d+') THEN trim(asack_yds)::INT END AS a_sack_yds,
    CASE WHEN regexp_full_match(trim(home_pass), '-?\d+') THEN trim(home_pass)::INT END AS h_net_pass_yds,
    CASE WHEN regexp_full_match(trim(away_pass), '-?\d+') THEN trim(away_pass)::INT END AS a_net_pass_yds,
    regexp_extract(hpass_tot, '^\s*(\d+)-(\d+)-(neg|-+)?(\d+)-(\d+)-(\d+)\s*$',
                   ['c', 'a', 's', 'y', 't', 'i']) AS hp,
    regexp_extract(apass_tot, '^\s*(\d+)-(\d+)-(neg|-+)?(\d+)-(\d+)-(\d+)\s*$',
                   ['c', 'a', 's', 'y', 't', 'i']) AS ap,
    CASE WHEN regexp_full_match(trim(home_turn), '-?\d+') THEN trim(home_turn)::INT END AS h_turnovers,
    CASE WHEN regexp_full_match(trim(away_turn), '-?\d+') THEN trim(away_turn)::INT END AS a_turnovers,
    CASE WHEN regexp_full_match(trim(home_pens), '-?\d+') THEN trim(home_pens)::INT END AS h_pens,
    CASE WHEN regexp_full_match(trim(away_pens), '-?\d+') THEN trim(away_pens)::INT END AS a_pens,
    CASE WHEN regexp_full_match(trim(hpens_yds), '-?\d+') THEN trim(hpens_yds)::INT END AS h_pen_yds,
    CASE WHEN regexp_full_match(trim(apens_yds), '-?\d+') THEN trim(apens_yds)::INT END AS a_pen_yds,
    CASE WHEN isnan(try_cast(trim(home_third) AS DOUBLE)) THEN NULL ELSE try_cast(trim(home_third) AS DOUBLE) END AS h_third_rate,
    CASE WHEN isnan(try_cast(trim(away_third) AS DOUBLE)) THEN NULL ELSE try_cast(trim(away_third) AS DOUBLE) END AS a_third_rate,
    CASE WHEN isnan(try_cast(trim(home_four) AS DOUBLE)) THEN NULL ELSE try_cast(trim(home_four) AS DOUBLE) END AS h_fourth_rate,
    CASE WHEN isnan(try_cast(trim(away_four) AS DOUBLE)) THEN NULL ELSE try_cast(trim(away_four) AS DOUBLE) END AS a_fourth_rate,
    CASE WHEN regexp_full_match(home_poss, '\s*\d+:\d{2}\s*')
         THEN regexp_extract(home_poss, '(\d+):(\d{2})', 1)::INT * 60 + regexp_extract(home_poss, '(\d+):(\d{2})', 2)::INT END AS h_poss_secs,
    CASE WHEN regexp_full_match(away_poss, '\s*\d+:\d{2}\s*')
         THEN regexp_extract(away_poss, '(\d+):(\d{2})', 1)::INT * 60 + regexp_extract(away_poss, '(\d+):(\d{2})', 2)::INT END AS a_poss_secs
  FROM flagged f
  WHERE NOT is_header AND gd IS NOT NULL
    AND coalesce(trim(home_team), '') <> '' AND coalesce(trim(away_team), '') <> ''
),
passes AS (
  SELECT *,
    CASE WHEN hp.c <> '' THEN hp.c::INT END AS h_pass_cmp, CASE WHEN hp.a <> '' THEN hp.a::INT END AS h_pass_att,
    CASE WHEN hp.y <> '' THEN (CASE WHEN hp.s <> '' THEN -1 ELSE 1 END) * hp.y::INT END AS h_pass_yds,
    CASE WHEN hp.t <> '' THEN hp.t::INT END AS h_pass_td, CASE WHEN hp.i <> '' THEN hp.i::INT END AS h_pass_int,
    CASE WHEN ap.c <> '' THEN ap.c::INT END AS a_pass_cmp, CASE WHEN ap.a <> '' THEN ap.a::INT END AS a_pass_att,
    CASE WHEN ap.y <> '' THEN (CASE WHEN ap.s <> '' THEN -1 ELSE 1 END) * ap.y::INT END AS a_pass_yds,
    CASE WHEN ap.t <> '' THEN ap.t::INT END AS a_pass_td, CASE WHEN ap.i <> '' THEN ap.i::INT END AS a_pass_int
  FROM parsed
),
played_rows AS (
  SELECT *,
    NOT (coalesce(h_score, 0) = 0 AND coalesce(a_score, 0) = 0 AND coalesce(h_total_yds, 0) = 0
     AND coalesce(a_total_yds, 0) = 0 AND coalesce(h_rush_yds, 0) = 0 AND coalesce(a_rush_yds, 0) = 0
     AND coalesce(h_rush_att, 0) = 0 AND coalesce(a_rush_att, 0) = 0 AND coalesce(h_sacks, 0) = 0
     AND coalesce(a_sacks, 0) = 0 AND coalesce(h_sack_yds, 0) = 0 AND coalesce(a_sack_yds, 0) = 0
     AND coalesce(h_net_pass_yds, 0) = 0 AND coalesce(a_net_pass_yds, 0) = 0
     AND coalesce(h_pass_cmp, 0) = 0 AND coalesce(a_pass_cmp, 0) = 0 AND coalesce(h_pass_att, 0) = 0
     AND coalesce(a_pass_att, 0) = 0 AND coalesce(h_pass_yds, 0) = 0 AND coalesce(a_pass_yds, 0) = 0
     AND coalesce(h_pass_td, 0) = 0 AND coalesce(a_pass_td, 0) = 0 AND coalesce(h_pass_int, 0) = 0
     AND coalesce(a_pass_int, 0) = 0 AND coalesce(h_turnovers, 0) = 0 AND coalesce(a_turnovers, 0) = 0
     AND coalesce(h_pens, 0) = 0 AND coalesce(a_pens, 0) = 0 AND coalesce(h_pen_yds, 0) = 0
     AND coalesce(a_pen_yds, 0) = 0 AND coalesce(h_third_rate, 0) = 0 AND coalesce(a_third_rate, 0) = 0
     AND coalesce(h_fourth_rate, 0) = 0 AND coalesce(a_fourth_rate, 0) = 0
     AND coalesce(h_poss_secs, 0) = 0 AND coalesce(a_poss_secs, 0) = 0) AS played,
    CASE WHEN lower(trim(vegasline)) = 'pick' THEN 0.0 ELSE
      CASE lower(trim(regexp_replace(trim(vegasline), '\s*\S+$', '')))
        WHEN lower(trim(home_team)) THEN -abs(try_cast(regexp_extract(trim(vegasline), '(\S+)$', 1) AS DOUBLE))
        WHEN lower(trim(away_team)) THEN abs(try_cast(regexp_extract(trim(vegasline), '(\S+)$', 1) AS DOUBLE))
      END END AS raw_line,
    try_cast(trim(overunder) AS DOUBLE) AS raw_total
  FROM passes
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, game_date, home_team, away_team
                               ORDER BY played DESC, exported_at DESC, line_no DESC, export_file DESC) AS rn
  FROM played_rows
),
games AS (
  SELECT league, season, game_date, home_team, away_team, played,
    CASE WHEN isnan(raw_line) THEN NULL ELSE raw_line END AS home_line,
    CASE WHEN isnan(raw_total) THEN NULL ELSE raw_total END AS total_line,
    CASE WHEN played THEN h_score END AS home_score, CASE WHEN played THEN h_total_yds END AS home_total_yds,
    CASE WHEN played THEN h_rush_yds END AS home_rush_yds, CASE WHEN played THEN h_rush_att END AS home_rush_att,
    CASE WHEN played THEN h_sacks END AS home_sacks, CASE WHEN played THEN h_sack_yds END AS home_sack_yds,
    CASE WHEN played THEN h_net_pass_yds END AS home_net_pass_yds,
    CASE WHEN played THEN h_pass_cmp END AS home_pass_cmp, CASE WHEN played THEN h_pass_att END AS home_pass_att,
    CASE WHEN played THEN h_pass_yds END AS home_pass_yds, CASE WHEN played THEN h_pass_td END AS home_pass_td,
    CASE WHEN played THEN h_pass_int END AS home_pass_int, CASE WHEN played THEN h_turnovers END AS home_turnovers,
    CASE WHEN played THEN h_pens END AS home_pens, CASE WHEN played THEN h_pen_yds END AS home_pen_yds,
    CASE WHEN played THEN h_third_rate END AS home_third_rate, CASE WHEN played THEN h_fourth_rate END AS home_fourth_rate,
    CASE WHEN played THEN h_poss_secs END AS home_poss_secs,
    CASE WHEN played AND h_poss_secs + a_poss_secs <> 0 THEN h_poss_secs / (h_poss_secs + a_poss_secs) END AS home_poss_share,
    CASE WHEN played THEN a_score END AS away_score, CASE WHEN played THEN a_total_yds END AS away_total_yds,
    CASE WHEN played THEN a_rush_yds END AS away_rush_yds, CASE WHEN played THEN a_rush_att END AS away_rush_att,
    CASE WHEN played THEN a_sacks END AS away_sacks, CASE WHEN played THEN a_sack_yds END AS away_sack_yds,
    CASE WHEN played THEN a_net_pass_yds END AS away_net_pass_yds,
    CASE WHEN played THEN a_pass_cmp END AS away_pass_cmp, CASE WHEN played THEN a_pass_att END AS away_pass_att,
    CASE WHEN played THEN a_pass_yds END AS away_pass_yds, CASE WHEN played THEN a_pass_td END AS away_pass_td,
    CASE WHEN played THEN a_pass_int END AS away_pass_int, CASE WHEN played THEN a_turnovers END AS away_turnovers,
    CASE WHEN played THEN a_pens END AS away_pens, CASE WHEN played THEN a_pen_yds END AS away_pen_yds,
    CASE WHEN played THEN a_third_rate END AS away_third_rate, CASE WHEN played THEN a_fourth_rate END AS away_fourth_rate,
    CASE WHEN played THEN a_poss_secs END AS away_poss_secs,
    CASE WHEN played AND h_poss_secs + a_poss_secs <> 0 THEN a_poss_secs / (h_poss_secs + a_poss_secs) END AS away_poss_share
  FROM ranked WHERE rn = 1
)
