-- Lead changes and ties from the running score of scoring plays (view `timeline` = score_timeline).
, t AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY seq) AS rn,
    last(CASE WHEN lead <> 0 THEN sign(lead) END IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM timeline
)
SELECT game_id, count(*) FILTER (WHERE lead <> 0 AND prev IS NOT NULL AND sign(lead) <> prev) AS lead_changes,
  count(*) FILTER (WHERE lead = 0 AND rn > 1) AS ties
FROM t GROUP BY game_id
