-- The nine attribution groups typed into one table: one row per data line with a key and its model.
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'automatic' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:automaticAdvEngine,ym:s:automaticClickBannerGroupName,ym:s:automaticCurrencyID,ym:s:automaticDirectBannerGroup,ym:s:automaticDirectClickBanner,ym:s:automaticDirectClickBannerName,ym:s:automaticDirectClickOrder,ym:s:automaticDirectClickOrderName,ym:s:automaticDirectConditionType,ym:s:automaticDirectPhraseOrCond,ym:s:automaticDirectPlatform,ym:s:automaticDirectPlatformType,ym:s:automaticGCLID,ym:s:automatichasGCLID,ym:s:automaticMessenger,ym:s:automaticRecommendationSystem,ym:s:automaticReferalSource,ym:s:automaticSearchEngine,ym:s:automaticSearchEngineRoot,ym:s:automaticSocialNetwork,ym:s:automaticSocialNetworkProfile,ym:s:automaticTrafficSource,ym:s:automaticUTMCampaign,ym:s:automaticUTMContent,ym:s:automaticUTMMedium,ym:s:automaticUTMSource,ym:s:automaticUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'cross_device_first' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:cross_device_firstAdvEngine,ym:s:cross_device_firstClickBannerGroupName,ym:s:cross_device_firstCurrencyID,ym:s:cross_device_firstDirectBannerGroup,ym:s:cross_device_firstDirectClickBanner,ym:s:cross_device_firstDirectClickBannerName,ym:s:cross_device_firstDirectClickOrder,ym:s:cross_device_firstDirectClickOrderName,ym:s:cross_device_firstDirectConditionType,ym:s:cross_device_firstDirectPhraseOrCond,ym:s:cross_device_firstDirectPlatform,ym:s:cross_device_firstDirectPlatformType,ym:s:cross_device_firstGCLID,ym:s:cross_device_firsthasGCLID,ym:s:cross_device_firstMessenger,ym:s:cross_device_firstRecommendationSystem,ym:s:cross_device_firstReferalSource,ym:s:cross_device_firstSearchEngine,ym:s:cross_device_firstSearchEngineRoot,ym:s:cross_device_firstSocialNetwork,ym:s:cross_device_firstSocialNetworkProfile,ym:s:cross_device_firstTrafficSource,ym:s:cross_device_firstUTMCampaign,ym:s:cross_device_firstUTMContent,ym:s:cross_device_firstUTMMedium,ym:s:cross_device_firstUTMSource,ym:s:cross_device_firstUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'cross_device_last' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:cross_device_lastAdvEngine,ym:s:cross_device_lastClickBannerGroupName,ym:s:cross_device_lastCurrencyID,ym:s:cross_device_lastDirectBannerGroup,ym:s:cross_device_lastDirectClickBanner,ym:s:cross_device_lastDirectClickBannerName,ym:s:cross_device_lastDirectClickOrder,ym:s:cross_device_lastDirectClickOrderName,ym:s:cross_device_lastDirectConditionType,ym:s:cross_device_lastDirectPhraseOrCond,ym:s:cross_device_lastDirectPlatform,ym:s:cross_device_lastDirectPlatformType,ym:s:cross_device_lastGCLID,ym:s:cross_device_lasthasGCLID,ym:s:cross_device_lastMessenger,ym:s:cross_device_lastRecommendationSystem,ym:s:cross_device_lastReferalSource,ym:s:cross_device_lastSearchEngine,ym:s:cross_device_lastSearchEngineRoot,ym:s:cross_device_lastSocialNetwork,ym:s:cross_device_lastSocialNetworkProfile,ym:s:cross_device_lastTrafficSource,ym:s:cross_device_lastUTMCampaign,ym:s:cross_device_lastUTMContent,ym:s:cross_device_lastUTMMedium,ym:s:cross_device_lastUTMSource,ym:s:cross_device_lastUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'cross_device_last_significant' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:cross_device_last_significantAdvEngine,ym:s:cross_device_last_significantClickBannerGroupName,ym:s:cross_device_last_significantCurrencyID,ym:s:cross_device_last_significantDirectBannerGroup,ym:s:cross_device_last_significantDirectClickBanner,ym:s:cross_device_last_significantDirectClickBannerName,ym:s:cross_device_last_significantDirectClickOrder,ym:s:cross_device_last_significantDirectClickOrderName,ym:s:cross_device_last_significantDirectConditionType,ym:s:cross_device_last_significantDirectPhraseOrCond,ym:s:cross_device_last_significantDirectPlatform,ym:s:cross_device_last_significantDirectPlatformType,ym:s:cross_device_last_significantGCLID,ym:s:cross_device_last_significanthasGCLID,ym:s:cross_device_last_significantMessenger,ym:s:cross_device_last_significantRecommendationSystem,ym:s:cross_device_last_significantReferalSource,ym:s:cross_device_last_significantSearchEngine,ym:s:cross_device_last_significantSearchEngineRoot,ym:s:cross_device_last_significantSocialNetwork,ym:s:cross_device_last_significantSocialNetworkProfile,ym:s:cross_device_last_significantTrafficSource,ym:s:cross_device_last_significantUTMCampaign,ym:s:cross_device_last_significantUTMContent,ym:s:cross_device_last_significantUTMMedium,ym:s:cross_device_last_significantUTMSource,ym:s:cross_device_last_significantUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'cross_device_last_yandex_direct_click' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:cross_device_last_yandex_direct_clickAdvEngine,ym:s:cross_device_last_yandex_direct_clickClickBannerGroupName,ym:s:cross_device_last_yandex_direct_clickCurrencyID,ym:s:cross_device_last_yandex_direct_clickDirectBannerGroup,ym:s:cross_device_last_yandex_direct_clickDirectClickBanner,ym:s:cross_device_last_yandex_direct_clickDirectClickBannerName,ym:s:cross_device_last_yandex_direct_clickDirectClickOrder,ym:s:cross_device_last_yandex_direct_clickDirectClickOrderName,ym:s:cross_device_last_yandex_direct_clickDirectConditionType,ym:s:cross_device_last_yandex_direct_clickDirectPhraseOrCond,ym:s:cross_device_last_yandex_direct_clickDirectPlatform,ym:s:cross_device_last_yandex_direct_clickDirectPlatformType,ym:s:cross_device_last_yandex_direct_clickGCLID,ym:s:cross_device_last_yandex_direct_clickhasGCLID,ym:s:cross_device_last_yandex_direct_clickMessenger,ym:s:cross_device_last_yandex_direct_clickRecommendationSystem,ym:s:cross_device_last_yandex_direct_clickReferalSource,ym:s:cross_device_last_yandex_direct_clickSearchEngine,ym:s:cross_device_last_yandex_direct_clickSearchEngineRoot,ym:s:cross_device_last_yandex_direct_clickSocialNetwork,ym:s:cross_device_last_yandex_direct_clickSocialNetworkProfile,ym:s:cross_device_last_yandex_direct_clickTrafficSource,ym:s:cross_device_last_yandex_direct_clickUTMCampaign,ym:s:cross_device_last_yandex_direct_clickUTMContent,ym:s:cross_device_last_yandex_direct_clickUTMMedium,ym:s:cross_device_last_yandex_direct_clickUTMSource,ym:s:cross_device_last_yandex_direct_clickUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'first' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:firstAdvEngine,ym:s:firstClickBannerGroupName,ym:s:firstCurrencyID,ym:s:firstDirectBannerGroup,ym:s:firstDirectClickBanner,ym:s:firstDirectClickBannerName,ym:s:firstDirectClickOrder,ym:s:firstDirectClickOrderName,ym:s:firstDirectConditionType,ym:s:firstDirectPhraseOrCond,ym:s:firstDirectPlatform,ym:s:firstDirectPlatformType,ym:s:firstGCLID,ym:s:firsthasGCLID,ym:s:firstMessenger,ym:s:firstRecommendationSystem,ym:s:firstReferalSource,ym:s:firstSearchEngine,ym:s:firstSearchEngineRoot,ym:s:firstSocialNetwork,ym:s:firstSocialNetworkProfile,ym:s:firstTrafficSource,ym:s:firstUTMCampaign,ym:s:firstUTMContent,ym:s:firstUTMMedium,ym:s:firstUTMSource,ym:s:firstUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'last' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:lastAdvEngine,ym:s:lastClickBannerGroupName,ym:s:lastCurrencyID,ym:s:lastDirectBannerGroup,ym:s:lastDirectClickBanner,ym:s:lastDirectClickBannerName,ym:s:lastDirectClickOrder,ym:s:lastDirectClickOrderName,ym:s:lastDirectConditionType,ym:s:lastDirectPhraseOrCond,ym:s:lastDirectPlatform,ym:s:lastDirectPlatformType,ym:s:lastGCLID,ym:s:lasthasGCLID,ym:s:lastMessenger,ym:s:lastRecommendationSystem,ym:s:lastReferalSource,ym:s:lastSearchEngine,ym:s:lastSearchEngineRoot,ym:s:lastSocialNetwork,ym:s:lastSocialNetworkProfile,ym:s:lastTrafficSource,ym:s:lastUTMCampaign,ym:s:lastUTMContent,ym:s:lastUTMMedium,ym:s:lastUTMSource,ym:s:lastUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'last_yandex_direct_click' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:last_yandex_direct_clickAdvEngine,ym:s:last_yandex_direct_clickClickBannerGroupName,ym:s:last_yandex_direct_clickCurrencyID,ym:s:last_yandex_direct_clickDirectBannerGroup,ym:s:last_yandex_direct_clickDirectClickBanner,ym:s:last_yandex_direct_clickDirectClickBannerName,ym:s:last_yandex_direct_clickDirectClickOrder,ym:s:last_yandex_direct_clickDirectClickOrderName,ym:s:last_yandex_direct_clickDirectConditionType,ym:s:last_yandex_direct_clickDirectPhraseOrCond,ym:s:last_yandex_direct_clickDirectPlatform,ym:s:last_yandex_direct_clickDirectPlatformType,ym:s:last_yandex_direct_clickGCLID,ym:s:last_yandex_direct_clickhasGCLID,ym:s:last_yandex_direct_clickMessenger,ym:s:last_yandex_direct_clickRecommendationSystem,ym:s:last_yandex_direct_clickReferalSource,ym:s:last_yandex_direct_clickSearchEngine,ym:s:last_yandex_direct_clickSearchEngineRoot,ym:s:last_yandex_direct_clickSocialNetwork,ym:s:last_yandex_direct_clickSocialNetworkProfile,ym:s:last_yandex_direct_clickTrafficSource,ym:s:last_yandex_direct_clickUTMCampaign,ym:s:last_yandex_direct_clickUTMContent,ym:s:last_yandex_direct_clickUTMMedium,ym:s:last_yandex_direct_clickUTMSource,ym:s:last_yandex_direct_clickUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
UNION ALL
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  'lastsign' AS model,
  nullif(f[3], '') AS "AdvEngine",
  nullif(f[4], '') AS "ClickBannerGroupName",
  nullif(f[5], '') AS "CurrencyID",
  CASE WHEN regexp_full_match(nullif(f[6], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS "DirectBannerGroup",
  nullif(f[7], '') AS "DirectClickBanner",
  nullif(f[8], '') AS "DirectClickBannerName",
  CASE WHEN regexp_full_match(nullif(f[9], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS "DirectClickOrder",
  nullif(f[10], '') AS "DirectClickOrderName",
  nullif(f[11], '') AS "DirectConditionType",
  nullif(f[12], '') AS "DirectPhraseOrCond",
  nullif(f[13], '') AS "DirectPlatform",
  nullif(f[14], '') AS "DirectPlatformType",
  nullif(f[15], '') AS "GCLID",
  CASE WHEN regexp_full_match(nullif(f[16], ''), ' *-?[0-9]+ *') THEN TRY_CAST(trim(nullif(f[16], '')) AS BIGINT) END AS "hasGCLID",
  nullif(f[17], '') AS "Messenger",
  nullif(f[18], '') AS "RecommendationSystem",
  nullif(f[19], '') AS "ReferalSource",
  nullif(f[20], '') AS "SearchEngine",
  nullif(f[21], '') AS "SearchEngineRoot",
  nullif(f[22], '') AS "SocialNetwork",
  nullif(f[23], '') AS "SocialNetworkProfile",
  nullif(f[24], '') AS "TrafficSource",
  nullif(f[25], '') AS "UTMCampaign",
  nullif(f[26], '') AS "UTMContent",
  nullif(f[27], '') AS "UTMMedium",
  nullif(f[28], '') AS "UTMSource",
  nullif(f[29], '') AS "UTMTerm"
FROM (SELECT string_split(line, chr(9)) AS f FROM visit_lines
      WHERE line_no > 0 AND request_id IN (
        SELECT request_id FROM log_requests WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:lastsignAdvEngine,ym:s:lastsignClickBannerGroupName,ym:s:lastsignCurrencyID,ym:s:lastsignDirectBannerGroup,ym:s:lastsignDirectClickBanner,ym:s:lastsignDirectClickBannerName,ym:s:lastsignDirectClickOrder,ym:s:lastsignDirectClickOrderName,ym:s:lastsignDirectConditionType,ym:s:lastsignDirectPhraseOrCond,ym:s:lastsignDirectPlatform,ym:s:lastsignDirectPlatformType,ym:s:lastsignGCLID,ym:s:lastsignhasGCLID,ym:s:lastsignMessenger,ym:s:lastsignRecommendationSystem,ym:s:lastsignReferalSource,ym:s:lastsignSearchEngine,ym:s:lastsignSearchEngineRoot,ym:s:lastsignSocialNetwork,ym:s:lastsignSocialNetworkProfile,ym:s:lastsignTrafficSource,ym:s:lastsignUTMCampaign,ym:s:lastsignUTMContent,ym:s:lastsignUTMMedium,ym:s:lastsignUTMSource,ym:s:lastsignUTMTerm'))
WHERE nullif(f[1], '') IS NOT NULL
