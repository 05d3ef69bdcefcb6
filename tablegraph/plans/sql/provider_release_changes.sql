WITH hdr AS (SELECT DISTINCT line AS header FROM provider_lines WHERE line_no = 1),
split AS (SELECT line_id, file_name, CASE WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1
     THEN list_transform(regexp_extract_all('"' || line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                         lambda x, i: CASE WHEN i = 1 THEN substr(x, 2) ELSE x END)
     ELSE regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1) END AS f FROM provider_lines WHERE line <> (SELECT header FROM hdr)),
loaded AS (
  SELECT line_id, file_name, f[1] AS npi, f[2] AS pac_id, f[3] AS enrollment_id, f[4] AS last_name, f[5] AS first_name, f[6] AS gender, f[7] AS credential, f[8] AS medical_school, f[9] AS graduation_year, f[10] AS primary_specialty, f[11] AS secondary_specialties, f[12] AS organization_legal_name, f[13] AS group_pac_id, f[14] AS group_member_count, f[15] AS line1_street, f[16] AS line2_street, f[17] AS city, f[18] AS state, f[19] AS zip_code, f[20] AS phone, f[21] AS ccn_1, f[22] AS lbn_1, f[23] AS ccn_2, f[24] AS lbn_2, f[25] AS ccn_3, f[26] AS lbn_3, f[27] AS ccn_4, f[28] AS lbn_4, f[29] AS ccn_5, f[30] AS lbn_5, f[31] AS accepts_assignment
  FROM split WHERE len(f) = 31
),
rows AS (
  SELECT DISTINCT regexp_extract(file_name, '^ndf_([0-9]{4})_([0-9]{2})_', 1) || '-' || regexp_extract(file_name, '^ndf_([0-9]{4})_([0-9]{2})_', 2) AS release_month, npi, group_pac_id, line1_street, ccn_1
  FROM loaded WHERE regexp_matches(file_name, '^ndf_[0-9]{4}_[0-9]{2}_') AND credential IN ('', 'MD', 'DO') AND (primary_specialty = '' OR NOT (contains(primary_specialty, 'AUDIOLOGIST') OR contains(primary_specialty, 'MIDWIFE') OR contains(primary_specialty, 'OPTOMETRY') OR contains(primary_specialty, 'PHILOSOPHY') OR contains(primary_specialty, 'WORKER') OR contains(primary_specialty, 'PRACTITIONER') OR contains(primary_specialty, 'ASSISTANT') OR contains(primary_specialty, 'THERAPIST') OR contains(primary_specialty, 'NURSE') OR contains(primary_specialty, 'NUTRITIONIST')))
),
months AS (
  SELECT release_month, lag(release_month) OVER (ORDER BY release_month) AS previous_month
  FROM (SELECT DISTINCT release_month FROM rows)
),
pairs AS (
  SELECT DISTINCT m.release_month, m.previous_month, a.npi
  FROM months m
  JOIN rows a ON a.release_month = m.release_month
  JOIN rows b ON b.release_month = m.previous_month AND b.npi = a.npi
),
groups_now AS (
  SELECT DISTINCT p.release_month, p.previous_month, p.npi, r.group_pac_id AS v FROM pairs p JOIN rows r ON r.release_month = p.release_month AND r.npi = p.npi
),
groups_before AS (
  SELECT DISTINCT p.release_month, p.previous_month, p.npi, r.group_pac_id AS v FROM pairs p JOIN rows r ON r.release_month = p.previous_month AND r.npi = p.npi
),
groups_added AS (
  SELECT release_month, previous_month, npi, count(*) AS c FROM (
    SELECT * FROM groups_now EXCEPT SELECT * FROM groups_before) GROUP BY ALL
),
groups_removed AS (
  SELECT release_month, previous_month, npi, count(*) AS c FROM (
    SELECT * FROM groups_before EXCEPT SELECT * FROM groups_now) GROUP BY ALL
),
addresses_now AS (
  SELECT DISTINCT p.release_month, p.previous_month, p.npi, r.line1_street AS v FROM pairs p JOIN rows r ON r.release_month = p.release_month AND r.npi = p.npi
),
addresses_before AS (
  SELECT DISTINCT p.release_month, p.previous_month, p.npi, r.line1_street AS v FROM pairs p JOIN rows r ON r.release_month = p.previous_month AND r.npi = p.npi
),
addresses_added AS (
  SELECT release_month, previous_month, npi, count(*) AS c FROM (
    SELECT * FROM addresses_now EXCEPT SELECT * FROM addresses_before) GROUP BY ALL
),
addresses_removed AS (
  SELECT release_month, previous_month, npi, count(*) AS c FROM (
    SELECT * FROM addresses_before EXCEPT SELECT * FROM addresses_now) GROUP BY ALL
),
hospitals_now AS (
  SELECT DISTINCT p.release_month, p.previous_month, p.npi, r.ccn_1 AS v FROM pairs p JOIN rows r ON r.release_month = p.release_month AND r.npi = p.npi
),
hospitals_before AS (
  SELECT DISTINCT p.release_month, p.previous_month, p.npi, r.ccn_1 AS v FROM pairs p JOIN rows r ON r.release_month = p.previous_month AND r.npi = p.npi
),
hospitals_added AS (
  SELECT release_month, previous_month, npi, count(*) AS c FROM (
    SELECT * FROM hospitals_now EXCEPT SELECT * FROM hospitals_before) GROUP BY ALL
),
hospitals_removed AS (
  SELECT release_month, previous_month, npi, count(*) AS c FROM (
    SELECT * FROM hospitals_before EXCEPT SELECT * FROM hospitals_now) GROUP BY ALL
)
SELECT p.release_month, p.previous_month, p.npi,
       CAST(coalesce(groups_added.c, 0) AS BIGINT) AS groups_added,
       CAST(coalesce(groups_removed.c, 0) AS BIGINT) AS groups_removed,
       CAST(coalesce(addresses_added.c, 0) AS BIGINT) AS addresses_added,
       CAST(coalesce(addresses_removed.c, 0) AS BIGINT) AS addresses_removed,
       CAST(coalesce(hospitals_added.c, 0) AS BIGINT) AS hospitals_added,
       CAST(coalesce(hospitals_removed.c, 0) AS BIGINT) AS hospitals_removed
FROM pairs p
LEFT JOIN groups_added ON groups_added.release_month = p.release_month AND groups_added.npi = p.npi
LEFT JOIN groups_removed ON groups_removed.release_month = p.release_month AND groups_removed.npi = p.npi
LEFT JOIN addresses_added ON addresses_added.release_month = p.release_month AND addresses_added.npi = p.npi
LEFT JOIN addresses_removed ON addresses_removed.release_month = p.release_month AND addresses_removed.npi = p.npi
LEFT JOIN hospitals_added ON hospitals_added.release_month = p.release_month AND hospitals_added.npi = p.npi
LEFT JOIN hospitals_removed ON hospitals_removed.release_month = p.release_month AND hospitals_removed.npi = p.npi
WHERE coalesce(groups_added.c, 0) > 0 OR coalesce(groups_removed.c, 0) > 0 OR coalesce(addresses_added.c, 0) > 0 OR coalesce(addresses_removed.c, 0) > 0 OR coalesce(hospitals_added.c, 0) > 0 OR coalesce(hospitals_removed.c, 0) > 0
