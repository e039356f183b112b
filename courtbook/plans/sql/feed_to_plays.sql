-- Play log of the commentary feed: newest delivery per event key, cleaned text,
-- home side first, 5반칙 tokens dropped, last token = action, clock MM:SS, seq per game.
WITH sched AS (
  SELECT game_id, home_team_id, away_team_id,
         CAST(timezone('UTC', scheduled_at) + INTERVAL 9 HOUR AS DATE) AS game_date
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn FROM games)
  WHERE rn = 1
),
winners AS (
  SELECT * FROM play_feed WHERE period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, period, event_no ORDER BY received_at DESC, msg_id DESC,
    home_text DESC NULLS LAST, clock DESC NULLS LAST, away_text DESC NULLS LAST) = 1
),
cleaned AS (
  SELECT *,
    trim(regexp_replace(nfc_normalize(home_text),
      '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS h,
    trim(regexp_replace(nfc_normalize(away_text),
      '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS a
  FROM winners
),
sided AS (
  SELECT *,
    CASE WHEN coalesce(h, '') <> '' THEN 'home' WHEN coalesce(a, '') <> '' THEN 'away' END AS side
  FROM cleaned
),
tok AS (
  SELECT *, CASE side WHEN 'home' THEN h ELSE a END AS txt,
    list_filter(string_split(CASE side WHEN 'home' THEN h ELSE a END, ' '), lambda t: t <> '5반칙') AS kept
  FROM sided WHERE side IS NOT NULL
),
parsed AS (
  SELECT *,
    CASE WHEN len(kept) >= 2 THEN kept[len(kept)] END AS last_tok,
    CASE WHEN len(kept) >= 2 THEN array_to_string(kept[1:len(kept) - 1], ' ') END AS player,
    CASE WHEN regexp_full_match(coalesce(clock, ''), '[0-9]{2}:[0-9]{2}')
         THEN CAST(substr(clock, 1, 2) AS INT) * 60 + CAST(substr(clock, 4, 2) AS INT) END AS clock_s,
    CASE period WHEN '1Q' THEN 1 WHEN '2Q' THEN 2 WHEN '3Q' THEN 3 WHEN '4Q' THEN 4 WHEN 'OT' THEN 5 END AS period_no,
    CASE WHEN len(kept) <= 1 THEN txt END AS note
  FROM tok
)
SELECT p.game_id, s.game_date,
  row_number() OVER (PARTITION BY p.game_id ORDER BY period_no, event_no) AS seq,
  period, period_no, event_no, clock, clock_s, side,
  CASE side WHEN 'home' THEN s.home_team_id ELSE s.away_team_id END AS team_id,
  player,
  CASE WHEN last_tok = '파울자유투' THEN '파울'
       WHEN last_tok IN ('교체(IN)', '교체(OUT)') THEN '교체' ELSE last_tok END AS action,
  CASE last_tok WHEN '교체(IN)' THEN 'IN' WHEN '교체(OUT)' THEN 'OUT' END AS sub,
  note,
  CASE WHEN last_tok LIKE '%교체%' AND last_tok NOT IN ('교체(IN)', '교체(OUT)') THEN 'sub'
       WHEN clock_s IS NULL THEN 'clock' END AS parse_error
FROM parsed p LEFT JOIN sched s USING (game_id)
