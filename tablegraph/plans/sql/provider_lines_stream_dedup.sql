SELECT line_id, file_name, line_no, landed_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no, line ORDER BY landed_at ASC NULLS LAST, line_id) AS rn
  FROM provider_lines
) WHERE rn = 1
