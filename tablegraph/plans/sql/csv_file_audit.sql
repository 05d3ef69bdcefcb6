WITH hdr AS (SELECT DISTINCT line AS header FROM provider_lines WHERE line_no = 1),
kinds AS (
  SELECT *, CASE WHEN line = (SELECT header FROM hdr) THEN 'header'
                 WHEN len(CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
     THEN list_transform(regexp_extract_all('"' || line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                         lambda x, i: CASE WHEN i = 1 THEN substr(x, 2) ELSE x END)
     ELSE regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1) END) <> 31 THEN 'ragged' ELSE 'data' END AS kind
  FROM provider_lines
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'ragged') AS ragged_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) - count(DISTINCT (line_no, line)) AS resent_lines,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM kinds GROUP BY file_name
