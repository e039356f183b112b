-- Points per team per minute of game time; a play at 0:00 counts in the minute before (view `plays`).
SELECT game_id, team_id,
  CAST(floor(CASE WHEN period_no <= 4 THEN 600 * (period_no - 1) + 600 - clock_s ELSE 2700 - clock_s END / 60)
       - CASE WHEN clock_s = 0 THEN 1 ELSE 0 END AS INT) AS minute,
  sum(pts) AS points
FROM cp WHERE pts > 0 AND clock_s IS NOT NULL GROUP BY ALL HAVING sum(pts) > 0
