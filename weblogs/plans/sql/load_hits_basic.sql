-- Typed rows of hits group 1: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'hits' AND fields = 'ym:pv:watchID,ym:pv:date,ym:pv:dateTime,ym:pv:pageViewID,ym:pv:counterID,ym:pv:clientID,ym:pv:counterUserIDHash,ym:pv:title,ym:pv:goalsID,ym:pv:URL'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM hit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "watchID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  CASE WHEN regexp_full_match(nullif(f[3], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(nullif(f[3], '') AS TIMESTAMP) END AS "dateTime",
  CASE WHEN regexp_full_match(nullif(f[4], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[4], '')) AS BIGINT) END AS "pageViewID",
  CASE WHEN regexp_full_match(nullif(f[5], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[5], '')) AS BIGINT) END AS "counterID",
  nullif(f[6], '') AS "clientID",
  nullif(f[7], '') AS "counterUserIDHash",
  nullif(f[8], '') AS "title",
  string_split(regexp_replace(nullif(f[9], ''), '[\[\]]', '', 'g'), ',') AS "goalsID",
  nullif(f[10], '') AS "URL"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
