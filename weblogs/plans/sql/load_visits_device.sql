-- Typed rows of visits group 4: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:from,ym:s:referer,ym:s:browser,ym:s:browserCountry,ym:s:browserEngine,ym:s:browserEngineVersion1,ym:s:browserEngineVersion2,ym:s:browserEngineVersion3,ym:s:browserEngineVersion4,ym:s:browserLanguage,ym:s:browserMajorVersion,ym:s:browserMinorVersion,ym:s:clientTimeZone,ym:s:cookieEnabled,ym:s:deviceCategory,ym:s:javascriptEnabled,ym:s:mobilePhone,ym:s:mobilePhoneModel,ym:s:operatingSystem,ym:s:operatingSystemRoot,ym:s:physicalScreenHeight,ym:s:physicalScreenWidth,ym:s:screenColors,ym:s:screenFormat,ym:s:screenHeight,ym:s:screenOrientation,ym:s:screenWidth,ym:s:windowClientHeight,ym:s:windowClientWidth'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM visit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  nullif(f[3], '') AS "from",
  nullif(f[4], '') AS "referer",
  nullif(f[5], '') AS "browser",
  nullif(f[6], '') AS "browserCountry",
  nullif(f[7], '') AS "browserEngine",
  CASE WHEN regexp_full_match(nullif(f[8], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[8], '')) AS BIGINT) END AS "browserEngineVersion1",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "browserEngineVersion2",
  CASE WHEN regexp_full_match(nullif(f[10], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[10], '')) AS BIGINT) END AS "browserEngineVersion3",
  CASE WHEN regexp_full_match(nullif(f[11], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[11], '')) AS BIGINT) END AS "browserEngineVersion4",
  nullif(f[12], '') AS "browserLanguage",
  CASE WHEN regexp_full_match(nullif(f[13], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[13], '')) AS BIGINT) END AS "browserMajorVersion",
  CASE WHEN regexp_full_match(nullif(f[14], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[14], '')) AS BIGINT) END AS "browserMinorVersion",
  CASE WHEN regexp_full_match(nullif(f[15], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[15], '')) AS BIGINT) END AS "clientTimeZone",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "cookieEnabled",
  nullif(f[17], '') AS "deviceCategory",
  CASE WHEN regexp_full_match(nullif(f[18], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[18], '')) AS BIGINT) END AS "javascriptEnabled",
  nullif(f[19], '') AS "mobilePhone",
  nullif(f[20], '') AS "mobilePhoneModel",
  nullif(f[21], '') AS "operatingSystem",
  nullif(f[22], '') AS "operatingSystemRoot",
  CASE WHEN regexp_full_match(nullif(f[23], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[23], '')) AS BIGINT) END AS "physicalScreenHeight",
  CASE WHEN regexp_full_match(nullif(f[24], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[24], '')) AS BIGINT) END AS "physicalScreenWidth",
  CASE WHEN regexp_full_match(nullif(f[25], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[25], '')) AS BIGINT) END AS "screenColors",
  nullif(f[26], '') AS "screenFormat",
  CASE WHEN regexp_full_match(nullif(f[27], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[27], '')) AS BIGINT) END AS "screenHeight",
  nullif(f[28], '') AS "screenOrientation",
  CASE WHEN regexp_full_match(nullif(f[29], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[29], '')) AS BIGINT) END AS "screenWidth",
  CASE WHEN regexp_full_match(nullif(f[30], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[30], '')) AS BIGINT) END AS "windowClientHeight",
  CASE WHEN regexp_full_match(nullif(f[31], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[31], '')) AS BIGINT) END AS "windowClientWidth"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
