-- Typed rows of hits group 3: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'hits' AND fields = 'ym:pv:watchID,ym:pv:date,ym:pv:link,ym:pv:download,ym:pv:notBounce,ym:pv:artificial,ym:pv:ecommerce,ym:pv:params,ym:pv:parsedParamsKey1,ym:pv:parsedParamsKey2,ym:pv:parsedParamsKey3,ym:pv:parsedParamsKey4,ym:pv:parsedParamsKey5,ym:pv:parsedParamsKey6,ym:pv:parsedParamsKey7,ym:pv:parsedParamsKey8,ym:pv:parsedParamsKey9,ym:pv:parsedParamsKey10,ym:pv:httpError,ym:pv:shareService,ym:pv:shareURL,ym:pv:shareTitle'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM hit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "watchID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  CASE WHEN regexp_full_match(nullif(f[3], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[3], '')) AS BIGINT) END AS "link",
  CASE WHEN regexp_full_match(nullif(f[4], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[4], '')) AS BIGINT) END AS "download",
  CASE WHEN regexp_full_match(nullif(f[5], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[5], '')) AS BIGINT) END AS "notBounce",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "artificial",
  nullif(f[7], '') AS "ecommerce",
  nullif(f[8], '') AS "params",
  string_split(regexp_replace(nullif(f[9], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey1",
  string_split(regexp_replace(nullif(f[10], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey2",
  string_split(regexp_replace(nullif(f[11], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey3",
  string_split(regexp_replace(nullif(f[12], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey4",
  string_split(regexp_replace(nullif(f[13], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey5",
  string_split(regexp_replace(nullif(f[14], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey6",
  string_split(regexp_replace(nullif(f[15], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey7",
  string_split(regexp_replace(nullif(f[16], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey8",
  string_split(regexp_replace(nullif(f[17], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey9",
  string_split(regexp_replace(nullif(f[18], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey10",
  nullif(f[19], '') AS "httpError",
  nullif(f[20], '') AS "shareService",
  nullif(f[21], '') AS "shareURL",
  nullif(f[22], '') AS "shareTitle"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
