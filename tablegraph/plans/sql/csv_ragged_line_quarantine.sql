WITH hdr AS (SELECT DISTINCT line AS header FROM provider_lines WHERE line_no = 1),
split AS (SELECT *, CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
     THEN list_transform(regexp_extract_all('"' || line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                         lambda x, i: CASE WHEN i = 1 THEN substr(x, 2) ELSE x END)
     ELSE regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1) END AS fields FROM provider_lines WHERE line <> (SELECT header FROM hdr))
SELECT line_id, file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count, line FROM split WHERE len(fields) <> 31
