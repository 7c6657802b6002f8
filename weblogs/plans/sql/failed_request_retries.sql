-- Export windows with failed or canceled requests and the smallest ready request of the window.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY request_id
      ORDER BY polled_at DESC,
        CASE status WHEN 'created' THEN 0 WHEN 'processed' THEN 1 WHEN 'processing_failed' THEN 2
                    WHEN 'canceled' THEN 3 WHEN 'cleaned_by_user' THEN 4 ELSE -1 END DESC) AS rn
    FROM log_requests
  ) WHERE rn = 1
)
SELECT counter_id, source, fields, date1, date2,
  count(*) FILTER (WHERE status IN ('processing_failed', 'canceled')) AS failed,
  min(request_id) FILTER (WHERE status IN ('processed', 'cleaned_by_user')) IS NOT NULL AS retried,
  min(request_id) FILTER (WHERE status IN ('processed', 'cleaned_by_user')) AS retry_request_id
FROM latest
GROUP BY ALL
HAVING count(*) FILTER (WHERE status IN ('processing_failed', 'canceled')) > 0
