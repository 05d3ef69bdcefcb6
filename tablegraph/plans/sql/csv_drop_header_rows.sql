WITH hdr AS (SELECT DISTINCT line AS header FROM provider_lines WHERE line_no = 1)
SELECT line_id, file_name, line_no FROM provider_lines WHERE line <> (SELECT header FROM hdr)
