-- Team box score by period and TOTAL over countable plays of the play log (view `plays`).
, scoped AS (SELECT *, period AS scope FROM cp UNION ALL SELECT *, 'TOTAL' AS scope FROM cp),
agg AS (
  SELECT game_id, scope AS period, team_id, sum(pts) AS points,
    count(*) FILTER (WHERE action IN ('2점슛성공', '덩크슛성공')) AS fg2_made,
    count(*) FILTER (WHERE action IN ('2점슛성공', '덩크슛성공', '2점슛시도')) AS fg2_att,
    count(*) FILTER (WHERE action = '3점슛성공') AS fg3_made,
    count(*) FILTER (WHERE action IN ('3점슛성공', '3점슛시도')) AS fg3_att,
    count(*) FILTER (WHERE action = '자유투성공') AS ft_made,
    count(*) FILTER (WHERE action IN ('자유투성공', '자유투시도')) AS ft_att,
    count(*) FILTER (WHERE action = '어시스트') AS assists,
    count(*) FILTER (WHERE action IN ('공격리바운드', '수비리바운드')) AS rebounds,
    count(*) FILTER (WHERE action = '덩크슛성공') AS dunks,
    count(*) FILTER (WHERE action = '스틸') AS steals,
    count(*) FILTER (WHERE action = '블록') AS blocks,
    count(*) FILTER (WHERE action = '파울') AS fouls,
    count(*) FILTER (WHERE action = '굿디펜스') AS good_defense,
    count(*) FILTER (WHERE action = '턴오버') AS turnovers
  FROM scoped GROUP BY ALL
)
SELECT game_id, period, team_id, points, fg2_made, fg2_att, fg3_made, fg3_att,
  fg2_made + fg3_made AS fg_made, fg2_att + fg3_att AS fg_att, ft_made, ft_att,
  printf('%.1f%% (%d/%d)', CASE WHEN fg2_att > 0 THEN round_even(fg2_made * 1000.0 / fg2_att, 0) / 10 ELSE 0 END, fg2_made, fg2_att) AS fg2_label,
  printf('%.1f%% (%d/%d)', CASE WHEN fg3_att > 0 THEN round_even(fg3_made * 1000.0 / fg3_att, 0) / 10 ELSE 0 END, fg3_made, fg3_att) AS fg3_label,
  printf('%.1f%% (%d/%d)', CASE WHEN fg2_att + fg3_att > 0 THEN round_even((fg2_made + fg3_made) * 1000.0 / (fg2_att + fg3_att), 0) / 10 ELSE 0 END, fg2_made + fg3_made, fg2_att + fg3_att) AS fg_label,
  printf('%.1f%% (%d/%d)', CASE WHEN ft_att > 0 THEN round_even(ft_made * 1000.0 / ft_att, 0) / 10 ELSE 0 END, ft_made, ft_att) AS ft_label,
  assists, rebounds, dunks, steals, blocks, fouls, good_defense, turnovers
FROM agg
