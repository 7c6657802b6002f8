-- One row per export request: attributes of its latest poll, poll counts and times, listed parts.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY request_id
      ORDER BY polled_at DESC,
        CASE status WHEN 'created' THEN 0 WHEN 'processed' THEN 1 WHEN 'processing_failed' THEN 2
                    WHEN 'canceled' THEN 3 WHEN 'cleaned_by_user' THEN 4 ELSE -1 END DESC) AS rn
    FROM log_requests
  ) WHERE rn = 1
), polls AS (
  SELECT request_id, count(*) AS polls, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
  FROM log_requests GROUP BY 1
), parts AS (
  SELECT request_id, count(*) AS n_parts FROM part_manifest GROUP BY 1
)
SELECT l.request_id, l.counter_id, l.source, l.date1, l.date2, l.fields,
  CAST(len(string_split(l.fields, ',')) AS INTEGER) AS n_fields, l.status,
  p.polls, p.first_polled_at, p.last_polled_at, coalesce(pp.n_parts, 0) AS n_parts
FROM latest l JOIN polls p USING (request_id) LEFT JOIN parts pp USING (request_id)
