-- Chosen snapshot (latest good fetch, ties to the larger page_id) and fetch counts per game and tab.
SELECT game_id, tab,
  arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE http_status = 200 AND coalesce(html, '') <> '') AS page_id,
  max(fetched_at) FILTER (WHERE http_status = 200 AND coalesce(html, '') <> '') AS fetched_at,
  count(*) AS snapshots,
  count(*) FILTER (WHERE NOT (http_status = 200 AND coalesce(html, '') <> '')) AS error_fetches
FROM game_pages GROUP BY game_id, tab
