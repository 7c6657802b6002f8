-- Typed rows of visits group 1: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:parsedParamsKey1,ym:s:parsedParamsKey10,ym:s:parsedParamsKey2,ym:s:parsedParamsKey3,ym:s:parsedParamsKey4,ym:s:parsedParamsKey5,ym:s:parsedParamsKey6,ym:s:parsedParamsKey7,ym:s:parsedParamsKey8,ym:s:parsedParamsKey9,ym:s:goalsCurrency,ym:s:goalsDateTime,ym:s:goalsID,ym:s:goalsOrder,ym:s:goalsPrice,ym:s:goalsSerialNumber,ym:s:bounce,ym:s:clientID,ym:s:counterID,ym:s:counterUserIDHash,ym:s:dateTime,ym:s:dateTimeUTC,ym:s:endURL,ym:s:ipAddress,ym:s:isNewUser,ym:s:pageViews,ym:s:regionCity,ym:s:regionCityID,ym:s:regionCountry,ym:s:regionCountryID,ym:s:startURL,ym:s:visitDuration,ym:s:watchIDs'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM visit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  string_split(regexp_replace(nullif(f[3], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey1",
  string_split(regexp_replace(nullif(f[4], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey10",
  string_split(regexp_replace(nullif(f[5], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey2",
  string_split(regexp_replace(nullif(f[6], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey3",
  string_split(regexp_replace(nullif(f[7], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey4",
  string_split(regexp_replace(nullif(f[8], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey5",
  string_split(regexp_replace(nullif(f[9], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey6",
  string_split(regexp_replace(nullif(f[10], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey7",
  string_split(regexp_replace(nullif(f[11], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey8",
  string_split(regexp_replace(nullif(f[12], ''), '[\[\]]', '', 'g'), ',') AS "parsedParamsKey9",
  string_split(regexp_replace(nullif(f[13], ''), '[\[\]]', '', 'g'), ',') AS "goalsCurrency",
  string_split(regexp_replace(nullif(f[14], ''), '[\[\]]', '', 'g'), ',') AS "goalsDateTime",
  string_split(regexp_replace(nullif(f[15], ''), '[\[\]]', '', 'g'), ',') AS "goalsID",
  string_split(regexp_replace(nullif(f[16], ''), '[\[\]]', '', 'g'), ',') AS "goalsOrder",
  string_split(regexp_replace(nullif(f[17], ''), '[\[\]]', '', 'g'), ',') AS "goalsPrice",
  string_split(regexp_replace(nullif(f[18], ''), '[\[\]]', '', 'g'), ',') AS "goalsSerialNumber",
  CASE WHEN regexp_full_match(nullif(f[19], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[19], '')) AS BIGINT) END AS "bounce",
  nullif(f[20], '') AS "clientID",
  CASE WHEN regexp_full_match(nullif(f[21], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[21], '')) AS BIGINT) END AS "counterID",
  nullif(f[22], '') AS "counterUserIDHash",
  CASE WHEN regexp_full_match(nullif(f[23], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(nullif(f[23], '') AS TIMESTAMP) END AS "dateTime",
  CASE WHEN regexp_full_match(nullif(f[24], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(nullif(f[24], '') AS TIMESTAMP) END AS "dateTimeUTC",
  nullif(f[25], '') AS "endURL",
  nullif(f[26], '') AS "ipAddress",
  CASE WHEN regexp_full_match(nullif(f[27], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[27], '')) AS BIGINT) END AS "isNewUser",
  CASE WHEN regexp_full_match(nullif(f[28], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[28], '')) AS BIGINT) END AS "pageViews",
  nullif(f[29], '') AS "regionCity",
  CASE WHEN regexp_full_match(nullif(f[30], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[30], '')) AS BIGINT) END AS "regionCityID",
  nullif(f[31], '') AS "regionCountry",
  CASE WHEN regexp_full_match(nullif(f[32], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[32], '')) AS BIGINT) END AS "regionCountryID",
  nullif(f[33], '') AS "startURL",
  CASE WHEN regexp_full_match(nullif(f[34], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[34], '')) AS BIGINT) END AS "visitDuration",
  string_split(regexp_replace(nullif(f[35], ''), '[\[\]]', '', 'g'), ',') AS "watchIDs"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
