-- Parts in which some line position was delivered more than once, and whether the copies agree.
WITH lines AS (
  SELECT 'hits' AS source, * FROM hit_lines
  UNION ALL
  SELECT 'visits' AS source, * FROM visit_lines
), per_line AS (
  SELECT source, request_id, part_number, line_no, min(counter_id) AS counter_id,
    count(*) AS copies, count(DISTINCT line) AS texts
  FROM lines GROUP BY ALL
)
SELECT source, request_id, part_number, min(counter_id) AS counter_id, max(copies) AS copies,
  count(*) AS lines, max(texts) <= 1 AS identical
FROM per_line GROUP BY ALL HAVING max(copies) > 1
