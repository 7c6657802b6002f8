-- Typed rows of visits group 2: every data line with a key of every request
-- whose field list is the group's, split on tabs, fields converted to their types.
WITH req AS (
  SELECT DISTINCT request_id FROM log_requests
  WHERE source = 'visits' AND fields = 'ym:s:visitID,ym:s:date,ym:s:impressionsProductVariant,ym:s:impressionsURL,ym:s:productsBrand,ym:s:productsCategory,ym:s:productsCategory1,ym:s:productsCategory2,ym:s:productsCategory3,ym:s:productsCategory4,ym:s:productsCoupon,ym:s:productsCurrency,ym:s:productsDiscount,ym:s:productsEventTime,ym:s:productsID,ym:s:productsList,ym:s:productsName,ym:s:productsPosition,ym:s:productsPrice,ym:s:productsPurchaseID,ym:s:productsQuantity,ym:s:productsVariant,ym:s:promotionCreative,ym:s:promotionCreativeSlot,ym:s:promotionEventTime,ym:s:promotionID,ym:s:promotionName,ym:s:promotionPosition,ym:s:promotionType,ym:s:purchaseAffiliation,ym:s:purchaseCoupon,ym:s:purchaseCurrency,ym:s:purchaseDateTime,ym:s:purchaseID,ym:s:purchaseProductQuantity,ym:s:purchaseRevenue'
), l AS (
  SELECT string_split(line, chr(9)) AS f
  FROM visit_lines
  WHERE line_no > 0 AND request_id IN (SELECT request_id FROM req)
)
SELECT
  nullif(f[1], '') AS "visitID",
  CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[2], '') AS DATE) END AS "date",
  string_split(regexp_replace(nullif(f[3], ''), '[\[\]]', '', 'g'), ',') AS "impressionsProductVariant",
  string_split(regexp_replace(nullif(f[4], ''), '[\[\]]', '', 'g'), ',') AS "impressionsURL",
  string_split(regexp_replace(nullif(f[5], ''), '[\[\]]', '', 'g'), ',') AS "productsBrand",
  string_split(regexp_replace(nullif(f[6], ''), '[\[\]]', '', 'g'), ',') AS "productsCategory",
  string_split(regexp_replace(nullif(f[7], ''), '[\[\]]', '', 'g'), ',') AS "productsCategory1",
  string_split(regexp_replace(nullif(f[8], ''), '[\[\]]', '', 'g'), ',') AS "productsCategory2",
  string_split(regexp_replace(nullif(f[9], ''), '[\[\]]', '', 'g'), ',') AS "productsCategory3",
  string_split(regexp_replace(nullif(f[10], ''), '[\[\]]', '', 'g'), ',') AS "productsCategory4",
  string_split(regexp_replace(nullif(f[11], ''), '[\[\]]', '', 'g'), ',') AS "productsCoupon",
  string_split(regexp_replace(nullif(f[12], ''), '[\[\]]', '', 'g'), ',') AS "productsCurrency",
  string_split(regexp_replace(nullif(f[13], ''), '[\[\]]', '', 'g'), ',') AS "productsDiscount",
  string_split(regexp_replace(nullif(f[14], ''), '[\[\]]', '', 'g'), ',') AS "productsEventTime",
  string_split(regexp_replace(nullif(f[15], ''), '[\[\]]', '', 'g'), ',') AS "productsID",
  string_split(regexp_replace(nullif(f[16], ''), '[\[\]]', '', 'g'), ',') AS "productsList",
  string_split(regexp_replace(nullif(f[17], ''), '[\[\]]', '', 'g'), ',') AS "productsName",
  string_split(regexp_replace(nullif(f[18], ''), '[\[\]]', '', 'g'), ',') AS "productsPosition",
  string_split(regexp_replace(nullif(f[19], ''), '[\[\]]', '', 'g'), ',') AS "productsPrice",
  string_split(regexp_replace(nullif(f[20], ''), '[\[\]]', '', 'g'), ',') AS "productsPurchaseID",
  string_split(regexp_replace(nullif(f[21], ''), '[\[\]]', '', 'g'), ',') AS "productsQuantity",
  string_split(regexp_replace(nullif(f[22], ''), '[\[\]]', '', 'g'), ',') AS "productsVariant",
  string_split(regexp_replace(nullif(f[23], ''), '[\[\]]', '', 'g'), ',') AS "promotionCreative",
  string_split(regexp_replace(nullif(f[24], ''), '[\[\]]', '', 'g'), ',') AS "promotionCreativeSlot",
  string_split(regexp_replace(nullif(f[25], ''), '[\[\]]', '', 'g'), ',') AS "promotionEventTime",
  string_split(regexp_replace(nullif(f[26], ''), '[\[\]]', '', 'g'), ',') AS "promotionID",
  string_split(regexp_replace(nullif(f[27], ''), '[\[\]]', '', 'g'), ',') AS "promotionName",
  string_split(regexp_replace(nullif(f[28], ''), '[\[\]]', '', 'g'), ',') AS "promotionPosition",
  string_split(regexp_replace(nullif(f[29], ''), '[\[\]]', '', 'g'), ',') AS "promotionType",
  string_split(regexp_replace(nullif(f[30], ''), '[\[\]]', '', 'g'), ',') AS "purchaseAffiliation",
  string_split(regexp_replace(nullif(f[31], ''), '[\[\]]', '', 'g'), ',') AS "purchaseCoupon",
  string_split(regexp_replace(nullif(f[32], ''), '[\[\]]', '', 'g'), ',') AS "purchaseCurrency",
  string_split(regexp_replace(nullif(f[33], ''), '[\[\]]', '', 'g'), ',') AS "purchaseDateTime",
  string_split(regexp_replace(nullif(f[34], ''), '[\[\]]', '', 'g'), ',') AS "purchaseID",
  string_split(regexp_replace(nullif(f[35], ''), '[\[\]]', '', 'g'), ',') AS "purchaseProductQuantity",
  string_split(regexp_replace(nullif(f[36], ''), '[\[\]]', '', 'g'), ',') AS "purchaseRevenue"
FROM l
WHERE nullif(f[1], '') IS NOT NULL
