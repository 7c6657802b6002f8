-- Typed rows of hits group 2: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'hits' AND fields = 'ym:pv:watchID,ym:pv:date,ym:pv:referer,ym:pv:UTMCampaign,ym:pv:UTMContent,ym:pv:UTMMedium,ym:pv:UTMSource,ym:pv:UTMTerm,ym:pv:from,ym:pv:hasGCLID,ym:pv:GCLID,ym:pv:lastTrafficSource,ym:pv:lastSearchEngineRoot,ym:pv:lastSearchEngine,ym:pv:lastAdvEngine,ym:pv:lastSocialNetwork,ym:pv:lastSocialNetworkProfile,ym:pv:recommendationSystem,ym:pv:messenger,ym:pv:browser'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM hit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "watchID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  nullif(f[3], '') AS "referer",
  nullif(f[4], '') AS "UTMCampaign",
  nullif(f[5], '') AS "UTMContent",
  nullif(f[6], '') AS "UTMMedium",
  nullif(f[7], '') AS "UTMSource",
  nullif(f[8], '') AS "UTMTerm",
  nullif(f[9], '') AS "from",
  CASE WHEN regexp_full_match(nullif(f[10], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[10], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[11], '') AS "GCLID",
  nullif(f[12], '') AS "lastTrafficSource",
  nullif(f[13], '') AS "lastSearchEngineRoot",
  nullif(f[14], '') AS "lastSearchEngine",
  nullif(f[15], '') AS "lastAdvEngine",
  nullif(f[16], '') AS "lastSocialNetwork",
  nullif(f[17], '') AS "lastSocialNetworkProfile",
  nullif(f[18], '') AS "recommendationSystem",
  nullif(f[19], '') AS "messenger",
  nullif(f[20], '') AS "browser"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
