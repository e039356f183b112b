-- Sources of every scheduled game (and of games only in pages or the feed) and whether it can be reported.
WITH sched AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn FROM games)
  WHERE rn = 1
),
chosen AS (
  SELECT game_id, tab FROM game_pages WHERE http_status = 200 AND coalesce(html, '') <> '' GROUP BY game_id, tab
),
pages AS (
  SELECT game_id, bool_or(tab = 'box') AS has_box,
         count(*) FILTER (WHERE tab IN ('1Q', '2Q', '3Q', '4Q', 'OT')) AS period_tabs
  FROM chosen GROUP BY game_id
),
ot_tab AS (SELECT DISTINCT game_id FROM game_pages WHERE tab = 'OT'),
feed AS (
  SELECT game_id, count(DISTINCT (period, event_no)) AS feed_events, bool_or(period = 'OT') AS ot_event
  FROM play_feed WHERE period IS NOT NULL GROUP BY game_id
),
ids AS (SELECT game_id FROM sched UNION SELECT game_id FROM game_pages UNION SELECT game_id FROM play_feed)
SELECT i.game_id, s.status, coalesce(p.has_box, false) AS has_box,
  CAST(coalesce(p.period_tabs, 0) AS INT) AS period_tabs, coalesce(f.feed_events, 0) AS feed_events,
  coalesce(s.has_ot IS NOT NULL AND s.has_ot <> (o.game_id IS NOT NULL OR coalesce(f.ot_event, false)), false)
    AS ot_flag_mismatch,
  coalesce(s.status, '') = 'final' AND NOT (coalesce(f.feed_events, 0) > 0 OR coalesce(p.period_tabs, 0) >= 4)
    AS missing
FROM ids i LEFT JOIN sched s USING (game_id) LEFT JOIN pages p USING (game_id)
LEFT JOIN ot_tab o USING (game_id) LEFT JOIN feed f USING (game_id)
