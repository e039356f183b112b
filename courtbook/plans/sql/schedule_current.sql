-- Current schedule row of every game (largest updated_at), its local (UTC+9) game day,
-- and whether an earlier row had it postponed.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn,
         min(CASE WHEN status = 'postponed' THEN updated_at END) OVER (PARTITION BY game_id) AS first_postponed
  FROM games
)
SELECT game_id, season_key, game_no, scheduled_at,
       CAST(timezone('UTC', scheduled_at) + INTERVAL 9 HOUR AS DATE) AS game_date,
       home_team_id, away_team_id, venue, status, has_ot,
       coalesce(first_postponed < updated_at, false) AS postponed_before
FROM ranked WHERE rn = 1
