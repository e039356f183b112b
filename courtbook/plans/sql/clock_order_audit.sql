-- Plays whose clock is larger than the previous timed play's in the period (view `plays`).
SELECT game_id, seq, period, clock_s, prev_seq, prev_clock_s FROM (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(clock_s) OVER w AS prev_clock_s
  FROM plays WHERE clock_s IS NOT NULL WINDOW w AS (PARTITION BY game_id, period ORDER BY seq))
WHERE clock_s > prev_clock_s
