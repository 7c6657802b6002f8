-- Data rows whose own date lies outside the window of the request that delivered them.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY request_id
      ORDER BY polled_at DESC,
        CASE status WHEN 'created' THEN 0 WHEN 'processed' THEN 1 WHEN 'processing_failed' THEN 2
                    WHEN 'canceled' THEN 3 WHEN 'cleaned_by_user' THEN 4 ELSE -1 END DESC) AS rn
    FROM log_requests
  ) WHERE rn = 1
), lines AS (
  SELECT 'hits' AS source, * FROM hit_lines WHERE line_no > 0
  UNION ALL
  SELECT 'visits' AS source, * FROM visit_lines WHERE line_no > 0
), dated AS (
  SELECT source, request_id, counter_id,
    CASE WHEN regexp_full_match(string_split(line, chr(9))[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(string_split(line, chr(9))[2] AS DATE) END AS date
  FROM lines
)
SELECT d.source, d.request_id, min(d.counter_id) AS counter_id, d.date, l.date1, l.date2,
  CAST(CASE WHEN d.date < l.date1 THEN d.date - l.date1 ELSE d.date - l.date2 END AS INTEGER) AS days_off,
  count(*) AS rows
FROM dated d JOIN latest l USING (request_id)
WHERE d.date IS NOT NULL AND (d.date < l.date1 OR d.date > l.date2)
GROUP BY d.source, d.request_id, d.date, l.date1, l.date2
