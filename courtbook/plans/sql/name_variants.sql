-- Raw player parts of feed texts (chosen side, 5반칙 tokens removed, white space at both ends stripped,
-- split on single spaces)
-- grouped by their cleaned form; names with at least two raw forms.
WITH chosen AS (
  SELECT CASE
    WHEN regexp_matches(home_text, '[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN home_text
    WHEN regexp_matches(away_text, '[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN away_text
  END AS raw
  FROM play_feed
),
kept AS (
  SELECT regexp_replace(array_to_string(list_filter(string_split(raw, ' '), lambda t: t <> '5반칙'), ' '),
    '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text
  FROM chosen WHERE raw IS NOT NULL
),
toks AS (SELECT string_split(text, ' ') AS t FROM kept),
parts AS (SELECT array_to_string(t[1:len(t) - 1], ' ') AS raw_player FROM toks WHERE len(t) >= 2),
forms AS (
  SELECT raw_player, count(*) AS n,
    trim(regexp_replace(nfc_normalize(raw_player),
      '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS clean_name
  FROM parts GROUP BY raw_player
)
SELECT clean_name, list_sort(list(raw_player)) AS variants, sum(n) AS rows
FROM forms GROUP BY clean_name HAVING count(*) >= 2
