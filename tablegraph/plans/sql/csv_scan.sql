SELECT line_id, CAST(len(fields) AS INTEGER) AS field_count, fields FROM (
  SELECT line_id, CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
     THEN list_transform(regexp_extract_all('"' || line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                         lambda x, i: CASE WHEN i = 1 THEN substr(x, 2) ELSE x END)
     ELSE regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1) END AS fields FROM provider_lines
)
