-- Days covered by two or more ready requests for the same site, log and field list.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY request_id
      ORDER BY polled_at DESC,
        CASE status WHEN 'created' THEN 0 WHEN 'processed' THEN 1 WHEN 'processing_failed' THEN 2
                    WHEN 'canceled' THEN 3 WHEN 'cleaned_by_user' THEN 4 ELSE -1 END DESC) AS rn
    FROM log_requests
  ) WHERE rn = 1
), days AS (
  SELECT counter_id, source, fields, request_id,
    CAST(unnest(generate_series(CAST(date1 AS TIMESTAMP), CAST(date2 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM latest WHERE status IN ('processed', 'cleaned_by_user')
)
SELECT counter_id, source, fields, day, count(*) AS requests, list_sort(list(request_id)) AS request_ids
FROM days GROUP BY ALL HAVING count(*) >= 2
