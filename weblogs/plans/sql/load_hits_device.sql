-- Typed rows of hits group 4: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'hits' AND fields = 'ym:pv:watchID,ym:pv:date,ym:pv:operatingSystem,ym:pv:browserMajorVersion,ym:pv:browserMinorVersion,ym:pv:browserCountry,ym:pv:browserEngine,ym:pv:browserEngineVersion1,ym:pv:browserEngineVersion2,ym:pv:browserEngineVersion3,ym:pv:browserEngineVersion4,ym:pv:browserLanguage,ym:pv:clientTimeZone,ym:pv:cookieEnabled,ym:pv:deviceCategory,ym:pv:javascriptEnabled,ym:pv:mobilePhone,ym:pv:mobilePhoneModel,ym:pv:operatingSystemRoot,ym:pv:physicalScreenHeight,ym:pv:physicalScreenWidth,ym:pv:screenColors,ym:pv:screenFormat,ym:pv:screenHeight,ym:pv:screenOrientation,ym:pv:screenWidth,ym:pv:windowClientHeight,ym:pv:windowClientWidth,ym:pv:ipAddress,ym:pv:regionCity,ym:pv:regionCountry,ym:pv:regionCityID,ym:pv:regionCountryID,ym:pv:isPageView,ym:pv:isTurboPage,ym:pv:isTurboApp,ym:pv:iFrame'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM hit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "watchID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  nullif(f[3], '') AS "operatingSystem",
  CASE WHEN regexp_full_match(nullif(f[4], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[4], '')) AS BIGINT) END AS "browserMajorVersion",
  CASE WHEN regexp_full_match(nullif(f[5], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[5], '')) AS BIGINT) END AS "browserMinorVersion",
  nullif(f[6], '') AS "browserCountry",
  nullif(f[7], '') AS "browserEngine",
  CASE WHEN regexp_full_match(nullif(f[8], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[8], '')) AS BIGINT) END AS "browserEngineVersion1",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "browserEngineVersion2",
  CASE WHEN regexp_full_match(nullif(f[10], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[10], '')) AS BIGINT) END AS "browserEngineVersion3",
  CASE WHEN regexp_full_match(nullif(f[11], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[11], '')) AS BIGINT) END AS "browserEngineVersion4",
  nullif(f[12], '') AS "browserLanguage",
  CASE WHEN regexp_full_match(nullif(f[13], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[13], '')) AS BIGINT) END AS "clientTimeZone",
  CASE WHEN regexp_full_match(nullif(f[14], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[14], '')) AS BIGINT) END AS "cookieEnabled",
  nullif(f[15], '') AS "deviceCategory",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "javascriptEnabled",
  nullif(f[17], '') AS "mobilePhone",
  nullif(f[18], '') AS "mobilePhoneModel",
  nullif(f[19], '') AS "operatingSystemRoot",
  CASE WHEN regexp_full_match(nullif(f[20], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[20], '')) AS BIGINT) END AS "physicalScreenHeight",
  CASE WHEN regexp_full_match(nullif(f[21], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[21], '')) AS BIGINT) END AS "physicalScreenWidth",
  CASE WHEN regexp_full_match(nullif(f[22], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[22], '')) AS BIGINT) END AS "screenColors",
  CASE WHEN regexp_full_match(nullif(f[23], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[23], '')) AS BIGINT) END AS "screenFormat",
  CASE WHEN regexp_full_match(nullif(f[24], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[24], '')) AS BIGINT) END AS "screenHeight",
  nullif(f[25], '') AS "screenOrientation",
  CASE WHEN regexp_full_match(nullif(f[26], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[26], '')) AS BIGINT) END AS "screenWidth",
  CASE WHEN regexp_full_match(nullif(f[27], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[27], '')) AS BIGINT) END AS "windowClientHeight",
  CASE WHEN regexp_full_match(nullif(f[28], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[28], '')) AS BIGINT) END AS "windowClientWidth",
  nullif(f[29], '') AS "ipAddress",
  nullif(f[30], '') AS "regionCity",
  nullif(f[31], '') AS "regionCountry",
  CASE WHEN regexp_full_match(nullif(f[32], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[32], '')) AS BIGINT) END AS "regionCityID",
  CASE WHEN regexp_full_match(nullif(f[33], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[33], '')) AS BIGINT) END AS "regionCountryID",
  CASE WHEN regexp_full_match(nullif(f[34], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[34], '')) AS BIGINT) END AS "isPageView",
  CASE WHEN regexp_full_match(nullif(f[35], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[35], '')) AS BIGINT) END AS "isTurboPage",
  CASE WHEN regexp_full_match(nullif(f[36], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[36], '')) AS BIGINT) END AS "isTurboApp",
  CASE WHEN regexp_full_match(nullif(f[37], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[37], '')) AS BIGINT) END AS "iFrame"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
