-- Hits and distinct clients per day, last traffic source and device category over the
-- loaded hits table: usable requests only, groups matched on watchID, the date of a row
-- being the first non-NULL group date in group order.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY request_id
      ORDER BY polled_at DESC,
        CASE status WHEN 'created' THEN 0 WHEN 'processed' THEN 1 WHEN 'processing_failed' THEN 2
                    WHEN 'canceled' THEN 3 WHEN 'cleaned_by_user' THEN 4 ELSE -1 END DESC) AS rn
    FROM log_requests
  ) WHERE rn = 1
), per_line AS (
  SELECT request_id, part_number, line_no, max(strlen(line)) + 1 AS bytes FROM hit_lines GROUP BY ALL
), delivered AS (
  SELECT request_id, part_number, sum(bytes) AS delivered FROM per_line GROUP BY ALL
), incomplete AS (
  SELECT DISTINCT m.request_id FROM part_manifest m LEFT JOIN delivered d USING (request_id, part_number)
  WHERE d.delivered IS NULL OR d.delivered < m.size
), usable AS (
  SELECT request_id,
    CASE fields WHEN 'ym:pv:watchID,ym:pv:date,ym:pv:dateTime,ym:pv:pageViewID,ym:pv:counterID,ym:pv:clientID,ym:pv:counterUserIDHash,ym:pv:title,ym:pv:goalsID,ym:pv:URL' THEN 1 WHEN 'ym:pv:watchID,ym:pv:date,ym:pv:referer,ym:pv:UTMCampaign,ym:pv:UTMContent,ym:pv:UTMMedium,ym:pv:UTMSource,ym:pv:UTMTerm,ym:pv:from,ym:pv:hasGCLID,ym:pv:GCLID,ym:pv:lastTrafficSource,ym:pv:lastSearchEngineRoot,ym:pv:lastSearchEngine,ym:pv:lastAdvEngine,ym:pv:lastSocialNetwork,ym:pv:lastSocialNetworkProfile,ym:pv:recommendationSystem,ym:pv:messenger,ym:pv:browser' THEN 2 WHEN 'ym:pv:watchID,ym:pv:date,ym:pv:link,ym:pv:download,ym:pv:notBounce,ym:pv:artificial,ym:pv:ecommerce,ym:pv:params,ym:pv:parsedParamsKey1,ym:pv:parsedParamsKey2,ym:pv:parsedParamsKey3,ym:pv:parsedParamsKey4,ym:pv:parsedParamsKey5,ym:pv:parsedParamsKey6,ym:pv:parsedParamsKey7,ym:pv:parsedParamsKey8,ym:pv:parsedParamsKey9,ym:pv:parsedParamsKey10,ym:pv:httpError,ym:pv:shareService,ym:pv:shareURL,ym:pv:shareTitle' THEN 3 WHEN 'ym:pv:watchID,ym:pv:date,ym:pv:operatingSystem,ym:pv:browserMajorVersion,ym:pv:browserMinorVersion,ym:pv:browserCountry,ym:pv:browserEngine,ym:pv:browserEngineVersion1,ym:pv:browserEngineVersion2,ym:pv:browserEngineVersion3,ym:pv:browserEngineVersion4,ym:pv:browserLanguage,ym:pv:clientTimeZone,ym:pv:cookieEnabled,ym:pv:deviceCategory,ym:pv:javascriptEnabled,ym:pv:mobilePhone,ym:pv:mobilePhoneModel,ym:pv:operatingSystemRoot,ym:pv:physicalScreenHeight,ym:pv:physicalScreenWidth,ym:pv:screenColors,ym:pv:screenFormat,ym:pv:screenHeight,ym:pv:screenOrientation,ym:pv:screenWidth,ym:pv:windowClientHeight,ym:pv:windowClientWidth,ym:pv:ipAddress,ym:pv:regionCity,ym:pv:regionCountry,ym:pv:regionCityID,ym:pv:regionCountryID,ym:pv:isPageView,ym:pv:isTurboPage,ym:pv:isTurboApp,ym:pv:iFrame' THEN 4 END AS g
  FROM latest
  WHERE source = 'hits' AND status IN ('processed', 'cleaned_by_user')
    AND request_id NOT IN (SELECT request_id FROM incomplete)
), typed AS (
  SELECT DISTINCT u.g, nullif(f[1], '') AS k,
    CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END AS d,
    CASE WHEN u.g = 1 THEN nullif(f[6], '') END AS client,
    CASE WHEN u.g = 2 THEN nullif(f[12], '') END AS src,
    CASE WHEN u.g = 4 THEN nullif(f[15], '') END AS dev
  FROM (SELECT request_id, string_split(line, chr(9)) AS f FROM hit_lines WHERE line_no > 0) l
  JOIN usable u USING (request_id)
  WHERE u.g IS NOT NULL AND nullif(f[1], '') IS NOT NULL
), keys AS (
  SELECT DISTINCT k FROM typed
), wide AS (
  SELECT keys.k, coalesce(v1.d, v2.d, v3.d, v4.d) AS date, v1.client, v2.src, v4.dev
  FROM keys
  LEFT JOIN (SELECT * FROM typed WHERE g = 1) v1 ON v1.k = keys.k
  LEFT JOIN (SELECT * FROM typed WHERE g = 2) v2 ON v2.k = keys.k
  LEFT JOIN (SELECT * FROM typed WHERE g = 3) v3 ON v3.k = keys.k
  LEFT JOIN (SELECT * FROM typed WHERE g = 4) v4 ON v4.k = keys.k
)
SELECT date, src AS "lastTrafficSource", dev AS "deviceCategory",
  count(DISTINCT k) AS hits, count(DISTINCT client) AS clients
FROM wide WHERE date IS NOT NULL
GROUP BY ALL
