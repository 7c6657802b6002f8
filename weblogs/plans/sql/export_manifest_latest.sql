-- One row per listed part of every request whose latest status is ready.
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
SELECT m.request_id, m.part_number, l.counter_id, l.source, l.date1, l.date2, l.status, m.size
FROM part_manifest m JOIN latest l USING (request_id)
WHERE l.status IN ('processed', 'cleaned_by_user')
