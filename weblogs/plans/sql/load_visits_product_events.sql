-- Typed rows of visits group 13: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:eventsProductBrand,ym:s:eventsProductCategory,ym:s:eventsProductCategory1,ym:s:eventsProductCategory2,ym:s:eventsProductCategory3,ym:s:eventsProductCategory4,ym:s:eventsProductCoupon,ym:s:eventsProductCurrency,ym:s:eventsProductDiscount,ym:s:eventsProductEventTime,ym:s:eventsProductID,ym:s:eventsProductList,ym:s:eventsProductName,ym:s:eventsProductPosition,ym:s:eventsProductPrice,ym:s:eventsProductQuantity,ym:s:eventsProductType,ym:s:eventsProductVariant,ym:s:impressionsDateTime,ym:s:impressionsProductBrand,ym:s:impressionsProductCategory,ym:s:impressionsProductCategory1,ym:s:impressionsProductCategory2,ym:s:impressionsProductCategory3,ym:s:impressionsProductCategory4,ym:s:impressionsProductCoupon,ym:s:impressionsProductCurrency,ym:s:impressionsProductDiscount,ym:s:impressionsProductEventTime,ym:s:impressionsProductID,ym:s:impressionsProductList,ym:s:impressionsProductName,ym:s:impressionsProductPrice,ym:s:impressionsProductQuantity'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM visit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  string_split(regexp_replace(nullif(f[3], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductBrand",
  string_split(regexp_replace(nullif(f[4], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductCategory",
  string_split(regexp_replace(nullif(f[5], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductCategory1",
  string_split(regexp_replace(nullif(f[6], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductCategory2",
  string_split(regexp_replace(nullif(f[7], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductCategory3",
  string_split(regexp_replace(nullif(f[8], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductCategory4",
  string_split(regexp_replace(nullif(f[9], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductCoupon",
  string_split(regexp_replace(nullif(f[10], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductCurrency",
  string_split(regexp_replace(nullif(f[11], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductDiscount",
  string_split(regexp_replace(nullif(f[12], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductEventTime",
  string_split(regexp_replace(nullif(f[13], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductID",
  string_split(regexp_replace(nullif(f[14], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductList",
  string_split(regexp_replace(nullif(f[15], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductName",
  string_split(regexp_replace(nullif(f[16], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductPosition",
  string_split(regexp_replace(nullif(f[17], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductPrice",
  string_split(regexp_replace(nullif(f[18], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductQuantity",
  string_split(regexp_replace(nullif(f[19], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductType",
  string_split(regexp_replace(nullif(f[20], ''), '[\[\]]', '', 'g'), ',') AS "eventsProductVariant",
  string_split(regexp_replace(nullif(f[21], ''), '[\[\]]', '', 'g'), ',') AS "impressionsDateTime",
  string_split(regexp_replace(nullif(f[22], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductBrand",
  string_split(regexp_replace(nullif(f[23], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductCategory",
  string_split(regexp_replace(nullif(f[24], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductCategory1",
  string_split(regexp_replace(nullif(f[25], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductCategory2",
  string_split(regexp_replace(nullif(f[26], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductCategory3",
  string_split(regexp_replace(nullif(f[27], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductCategory4",
  string_split(regexp_replace(nullif(f[28], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductCoupon",
  string_split(regexp_replace(nullif(f[29], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductCurrency",
  string_split(regexp_replace(nullif(f[30], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductDiscount",
  string_split(regexp_replace(nullif(f[31], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductEventTime",
  string_split(regexp_replace(nullif(f[32], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductID",
  string_split(regexp_replace(nullif(f[33], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductList",
  string_split(regexp_replace(nullif(f[34], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductName",
  string_split(regexp_replace(nullif(f[35], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductPrice",
  string_split(regexp_replace(nullif(f[36], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductQuantity"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
