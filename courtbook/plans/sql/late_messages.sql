-- Feed rows received more than four hours after their game's current scheduled tip-off.
WITH sched AS (
  SELECT game_id, scheduled_at
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn FROM games)
  WHERE rn = 1
)
SELECT f.msg_id, f.game_id, f.period, f.event_no, f.received_at,
       CAST(floor((epoch_us(f.received_at) - epoch_us(s.scheduled_at) - CAST(14400000000 AS BIGINT)) / 1000000) AS BIGINT)
         AS delay_s
FROM play_feed f JOIN sched s USING (game_id)
WHERE epoch_us(f.received_at) > epoch_us(s.scheduled_at) + CAST(14400000000 AS BIGINT)
