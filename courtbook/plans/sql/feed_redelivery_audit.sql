-- Per game: rows, exact duplicate rows, distinct messages, redeliveries, event keys and corrected keys.
WITH dup AS (
  SELECT game_id, sum(n) AS rows, sum(n - 1) AS exact_duplicates
  FROM (SELECT game_id, count(*) AS n FROM play_feed
        GROUP BY msg_id, game_id, period, event_no, home_text, clock, away_text, received_at)
  GROUP BY game_id
),
msgs AS (SELECT game_id, count(DISTINCT msg_id) AS msg_ids FROM play_feed GROUP BY game_id),
keys AS (
  SELECT game_id, count(*) AS event_keys,
         count(*) FILTER (WHERE m > 1 OR t > 1) AS corrected_events
  FROM (SELECT game_id, period, event_no, count(DISTINCT msg_id) AS m,
               count(DISTINCT (home_text, clock, away_text)) AS t
        FROM play_feed WHERE period IS NOT NULL GROUP BY game_id, period, event_no)
  GROUP BY game_id
)
SELECT d.game_id, d.rows, d.exact_duplicates, m.msg_ids, d.rows - m.msg_ids AS redeliveries,
       coalesce(k.event_keys, 0) AS event_keys, coalesce(k.corrected_events, 0) AS corrected_events
FROM dup d JOIN msgs m USING (game_id) LEFT JOIN keys k USING (game_id)
