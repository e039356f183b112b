-- Substitutions that do not alternate IN and OUT within a period (view `plays`).
, s AS (
  SELECT *, lag(sub) OVER w AS prev, row_number() OVER w AS rn FROM plays WHERE sub IS NOT NULL
  WINDOW w AS (PARTITION BY game_id, period, team_id, player ORDER BY seq)
),
a AS (
  SELECT game_id, period, team_id, player, count(*) FILTER (WHERE sub = 'IN') AS ins,
    count(*) FILTER (WHERE sub = 'OUT') AS outs, bool_or(prev = sub) AS rep, bool_or(rn = 1 AND sub = 'OUT') AS of
  FROM s GROUP BY ALL
)
SELECT game_id, period, team_id, player, ins, outs,
  CASE WHEN outs > 0 AND ins = 0 THEN 'no_in' WHEN ins > 0 AND outs = 0 THEN 'no_out'
       WHEN rep THEN 'repeat' WHEN of THEN 'out_first' END AS problem
FROM a WHERE (outs > 0 AND ins = 0) OR (ins > 0 AND outs = 0) OR rep OR of
