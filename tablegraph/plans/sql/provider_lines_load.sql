WITH hdr AS (SELECT DISTINCT line AS header FROM provider_lines WHERE line_no = 1),
split AS (SELECT line_id, file_name, CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
     THEN list_transform(regexp_extract_all('"' || line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                         lambda x, i: CASE WHEN i = 1 THEN substr(x, 2) ELSE x END)
     ELSE regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1) END AS f FROM provider_lines WHERE line <> (SELECT header FROM hdr)),
loaded AS (
  SELECT line_id, file_name, f[1] AS npi, f[2] AS pac_id, f[3] AS enrollment_id, f[4] AS last_name, f[5] AS first_name, f[6] AS gender, f[7] AS credential, f[8] AS medical_school, f[9] AS graduation_year, f[10] AS primary_specialty, f[11] AS secondary_specialties, f[12] AS organization_legal_name, f[13] AS group_pac_id, f[14] AS group_member_count, f[15] AS line1_street, f[16] AS line2_street, f[17] AS city, f[18] AS state, f[19] AS zip_code, f[20] AS phone, f[21] AS ccn_1, f[22] AS lbn_1, f[23] AS ccn_2, f[24] AS lbn_2, f[25] AS ccn_3, f[26] AS lbn_3, f[27] AS ccn_4, f[28] AS lbn_4, f[29] AS ccn_5, f[30] AS lbn_5, f[31] AS accepts_assignment
  FROM split WHERE len(f) = 31
)
SELECT * EXCLUDE (file_name) FROM loaded
