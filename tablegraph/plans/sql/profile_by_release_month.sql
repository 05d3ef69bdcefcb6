WITH hdr AS (SELECT DISTINCT line AS header FROM provider_lines WHERE line_no = 1),
split AS (SELECT line_id, file_name, CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
     THEN list_transform(regexp_extract_all('"' || line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                         lambda x, i: CASE WHEN i = 1 THEN substr(x, 2) ELSE x END)
     ELSE regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1) END AS f FROM provider_lines WHERE line <> (SELECT header FROM hdr)),
loaded AS (
  SELECT line_id, file_name, f[1] AS npi, f[2] AS pac_id, f[3] AS enrollment_id, f[4] AS last_name, f[5] AS first_name, f[6] AS gender, f[7] AS credential, f[8] AS medical_school, f[9] AS graduation_year, f[10] AS primary_specialty, f[11] AS secondary_specialties, f[12] AS organization_legal_name, f[13] AS group_pac_id, f[14] AS group_member_count, f[15] AS line1_street, f[16] AS line2_street, f[17] AS city, f[18] AS state, f[19] AS zip_code, f[20] AS phone, f[21] AS ccn_1, f[22] AS lbn_1, f[23] AS ccn_2, f[24] AS lbn_2, f[25] AS ccn_3, f[26] AS lbn_3, f[27] AS ccn_4, f[28] AS lbn_4, f[29] AS ccn_5, f[30] AS lbn_5, f[31] AS accepts_assignment
  FROM split WHERE len(f) = 31
),
monthly AS (SELECT DISTINCT regexp_extract(file_name, '^ndf_([0-9]{4})_([0-9]{2})_', 1) || '-' || regexp_extract(file_name, '^ndf_([0-9]{4})_([0-9]{2})_', 2) AS release_month, npi, pac_id, enrollment_id, gender, medical_school, graduation_year, primary_specialty, organization_legal_name, group_pac_id, group_member_count, line1_street, city, state, zip_code, ccn_1, lbn_1, ccn_2, lbn_2, ccn_3, lbn_3, ccn_4, lbn_4, ccn_5, lbn_5 FROM loaded WHERE regexp_matches(file_name, '^ndf_[0-9]{4}_[0-9]{2}_') AND credential IN ('', 'MD', 'DO') AND (primary_specialty = '' OR NOT (contains(primary_specialty, 'AUDIOLOGIST') OR contains(primary_specialty, 'MIDWIFE') OR contains(primary_specialty, 'OPTOMETRY') OR contains(primary_specialty, 'PHILOSOPHY') OR contains(primary_specialty, 'WORKER') OR contains(primary_specialty, 'PRACTITIONER') OR contains(primary_specialty, 'ASSISTANT') OR contains(primary_specialty, 'THERAPIST') OR contains(primary_specialty, 'NURSE') OR contains(primary_specialty, 'NUTRITIONIST')))),
cells AS (
  UNPIVOT (SELECT release_month, npi, pac_id, enrollment_id, gender, medical_school, graduation_year, primary_specialty, organization_legal_name, group_pac_id, group_member_count, line1_street, city, state, zip_code, ccn_1, lbn_1, ccn_2, lbn_2, ccn_3, lbn_3, ccn_4, lbn_4, ccn_5, lbn_5 FROM monthly) ON npi, pac_id, enrollment_id, gender, medical_school, graduation_year, primary_specialty, organization_legal_name, group_pac_id, group_member_count, line1_street, city, state, zip_code, ccn_1, lbn_1, ccn_2, lbn_2, ccn_3, lbn_3, ccn_4, lbn_4, ccn_5, lbn_5 INTO NAME column_name VALUE value
),
counts AS (
  SELECT release_month, column_name, value, count(*) AS value_count FROM cells GROUP BY ALL
),
stats AS (
  SELECT release_month, column_name, count(*) AS distinct_count,
         CAST(coalesce(sum(value_count) FILTER (WHERE x IS NOT NULL), 0) AS BIGINT) AS numeric_cells,
         sum(x * value_count) AS total
  FROM (SELECT *, CASE WHEN isfinite(CASE WHEN regexp_full_match(value, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x00-\x20]*')
          THEN TRY_CAST(regexp_extract(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END) THEN CASE WHEN regexp_full_match(value, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x00-\x20]*')
          THEN TRY_CAST(regexp_extract(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END END AS x FROM counts)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY release_month, column_name ORDER BY value_count DESC, value) AS pos FROM counts
),
top AS (
  SELECT release_month, column_name, list(value ORDER BY pos) AS top_values, list(value_count ORDER BY pos) AS top_counts
  FROM ranked WHERE pos <= 10 GROUP BY ALL
)
SELECT t.release_month, t.column_name, t.top_values, t.top_counts, s.distinct_count,
       CASE WHEN s.numeric_cells > 0 THEN s.total / s.numeric_cells ELSE 0.0 END AS mean
FROM top t JOIN stats s ON t.release_month IS NOT DISTINCT FROM s.release_month AND t.column_name IS NOT DISTINCT FROM s.column_name
