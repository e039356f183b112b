-- Standings over final games (view `results` = game_results).
, tg AS (
  SELECT r.season_key, r.home_team_id AS team_id, r.home_points AS pf, r.away_points AS pa FROM results r
    JOIN sched s USING (game_id) WHERE s.status = 'final'
  UNION ALL
  SELECT r.season_key, r.away_team_id, r.away_points, r.home_points FROM results r
    JOIN sched s USING (game_id) WHERE s.status = 'final'
),
agg AS (
  SELECT season_key, team_id, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
    count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS ties,
    sum(pf) AS points_for, sum(pa) AS points_against
  FROM tg GROUP BY ALL
)
SELECT *, CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_pct,
  (SELECT 1 + count(*) FROM agg b WHERE b.season_key = a.season_key AND
     (CASE WHEN b.wins + b.losses > 0 THEN b.wins / (b.wins + b.losses) END >
        coalesce(CASE WHEN a.wins + a.losses > 0 THEN a.wins / (a.wins + a.losses) END, -1)
      OR (coalesce(CASE WHEN b.wins + b.losses > 0 THEN b.wins / (b.wins + b.losses) END, -1) =
          coalesce(CASE WHEN a.wins + a.losses > 0 THEN a.wins / (a.wins + a.losses) END, -1)
          AND b.points_for - b.points_against > a.points_for - a.points_against))) AS rank
FROM agg a
