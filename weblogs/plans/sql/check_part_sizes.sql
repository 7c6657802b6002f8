-- Every listed part with the bytes delivered (one copy of each line, the longest,
-- plus one newline) and its status: missing, ok (at least the declared size) or short.
WITH lines AS (
  SELECT request_id, part_number, line_no, line FROM hit_lines
  UNION ALL
  SELECT request_id, part_number, line_no, line FROM visit_lines
), per_line AS (
  SELECT request_id, part_number, line_no, max(strlen(line)) + 1 AS bytes
  FROM lines GROUP BY ALL
), delivered AS (
  SELECT request_id, part_number, CAST(sum(bytes) AS BIGINT) AS delivered_bytes
  FROM per_line GROUP BY ALL
)
SELECT m.request_id, m.part_number, m.size, d.delivered_bytes,
  CASE WHEN d.delivered_bytes IS NULL THEN 'missing'
       WHEN d.delivered_bytes >= m.size THEN 'ok'
       ELSE 'short' END AS status
FROM part_manifest m LEFT JOIN delivered d USING (request_id, part_number)
