-- Playing time per scope: sum of IN clocks minus sum of OUT clocks (view `plays`).
, scoped AS (SELECT *, period AS scope FROM cp UNION ALL SELECT *, 'TOTAL' AS scope FROM cp),
agg AS (
  SELECT game_id, scope AS period, team_id, player,
    CAST(sum(clock_s) FILTER (WHERE sub = 'IN') - sum(clock_s) FILTER (WHERE sub = 'OUT') AS BIGINT) AS seconds
  FROM scoped GROUP BY ALL
)
SELECT *, CASE WHEN seconds IS NOT NULL THEN CAST(floor(seconds / 60) AS BIGINT) || ':' || ((seconds % 60 + 60) % 60) END AS time
FROM agg
