-- Average points scored and conceded per period (view `team_rows` = team_report).
, r AS (
  SELECT t.*, s.season_key, s.home_team_id, s.away_team_id FROM team_rows t JOIN sched s USING (game_id)
  WHERE t.period <> 'TOTAL'
)
SELECT a.season_key, a.team_id, a.period, count(*) AS games, avg(a.points) AS avg_points,
  avg(coalesce(b.points, 0)) AS avg_allowed
FROM r a LEFT JOIN team_rows b ON b.game_id = a.game_id AND b.period = a.period AND b.team_id =
  CASE WHEN a.team_id = a.home_team_id THEN a.away_team_id WHEN a.team_id = a.away_team_id THEN a.home_team_id END
GROUP BY ALL
