-- Header field names of every delivered part, with one leading log prefix removed.
WITH headers AS (
  SELECT DISTINCT request_id, part_number, regexp_replace(line, '^\x{FEFF}', '') AS line
  FROM (SELECT * FROM hit_lines UNION ALL SELECT * FROM visit_lines)
  WHERE line_no = 0
), names AS (
  SELECT request_id, part_number, string_split(line, chr(9)) AS names FROM headers
)
SELECT request_id, part_number, CAST(pos AS INTEGER) AS position, names[pos] AS raw_name,
  regexp_replace(names[pos], '^ym:(pv|s):', '') AS name
FROM names, range(1, len(names) + 1) AS r(pos)
