-- Tabs whose latest fetch is not good, or whose chosen good snapshot lacks '</html>'.
WITH t AS (
  SELECT game_id, tab,
    arg_max(http_status, (fetched_at, page_id)) AS latest_status,
    arg_max(http_status = 200 AND coalesce(html, '') <> '', (fetched_at, page_id)) AS latest_good,
    arg_max(contains(html, '</html>'), (fetched_at, page_id))
      FILTER (WHERE http_status = 200 AND coalesce(html, '') <> '') AS chosen_complete,
    bool_or(http_status = 200 AND coalesce(html, '') <> '') AS has_good
  FROM game_pages GROUP BY game_id, tab
)
SELECT game_id, tab, latest_status, coalesce(NOT chosen_complete, false) AS truncated, has_good
FROM t WHERE NOT latest_good OR coalesce(NOT chosen_complete, false)
