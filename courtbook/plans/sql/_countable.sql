-- Shared prefix: countable plays with points, and the current schedule row.
WITH sched AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn FROM games)
  WHERE rn = 1
),
cp AS (
  SELECT *,
    CASE WHEN action IN ('2점슛성공', '덩크슛성공') THEN 2 WHEN action = '3점슛성공' THEN 3
         WHEN action = '자유투성공' THEN 1 ELSE 0 END AS pts
  FROM plays WHERE player IS NOT NULL AND parse_error IS NULL AND coalesce(action, '') <> '기타파울'
)
