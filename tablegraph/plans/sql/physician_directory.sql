WITH all_records AS (
  SELECT
    coalesce(npi, '') AS npi,
    coalesce(pac_id, '') AS pac_id,
    coalesce(enrollment_id, '') AS enrollment_id,
    coalesce(last_name, '') AS last_name,
    coalesce(first_name, '') AS first_name,
    coalesce(gender, '') AS gender,
    coalesce(credential, '') AS credential,
    coalesce(medical_school, '') AS medical_school,
    coalesce(graduation_year, '') AS graduation_year,
    coalesce(primary_specialty, '') AS primary_specialty,
    coalesce(secondary_specialties, '') AS secondary_specialties,
    coalesce(organization_legal_name, '') AS organization_legal_name,
    coalesce(group_pac_id, '') AS group_pac_id,
    coalesce(group_member_count, '') AS group_member_count,
    coalesce(line1_street, '') AS line1_street,
    coalesce(line2_street, '') AS line2_street,
    coalesce(city, '') AS city,
    coalesce(state, '') AS state,
    coalesce(zip_code, '') AS zip_code,
    coalesce(phone, '') AS phone,
    coalesce(ccn_1, '') AS ccn_1,
    coalesce(lbn_1, '') AS lbn_1,
    coalesce(ccn_2, '') AS ccn_2,
    coalesce(lbn_2, '') AS lbn_2,
    coalesce(ccn_3, '') AS ccn_3,
    coalesce(lbn_3, '') AS lbn_3,
    coalesce(ccn_4, '') AS ccn_4,
    coalesce(lbn_4, '') AS lbn_4,
    coalesce(ccn_5, '') AS ccn_5,
    coalesce(lbn_5, '') AS lbn_5,
    coalesce(accepts_assignment, '') AS accepts_assignment
  FROM provider_records
),
records AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(npi, '[+-]?[0-9]+') THEN TRY_CAST(npi AS BIGINT) END AS id FROM all_records
  WHERE CASE WHEN regexp_full_match(npi, '[+-]?[0-9]+') THEN TRY_CAST(npi AS BIGINT) END IS NOT NULL AND credential IN ('', 'MD', 'DO') AND (primary_specialty = '' OR NOT (contains(primary_specialty, 'AUDIOLOGIST') OR contains(primary_specialty, 'MIDWIFE') OR contains(primary_specialty, 'OPTOMETRY') OR contains(primary_specialty, 'PHILOSOPHY') OR contains(primary_specialty, 'WORKER') OR contains(primary_specialty, 'PRACTITIONER') OR contains(primary_specialty, 'ASSISTANT') OR contains(primary_specialty, 'THERAPIST') OR contains(primary_specialty, 'NURSE') OR contains(primary_specialty, 'NUTRITIONIST')))
),
top_last_name AS (
  SELECT id, last_name FROM (SELECT id, last_name, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, last_name) AS place FROM records WHERE last_name <> '' GROUP BY id, last_name)
  WHERE place = 1
),
top_first_name AS (
  SELECT id, first_name FROM (SELECT id, first_name, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, first_name) AS place FROM records WHERE first_name <> '' GROUP BY id, first_name)
  WHERE place = 1
),
top_gender AS (
  SELECT id, gender FROM (SELECT id, gender, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, gender) AS place FROM records WHERE gender <> '' GROUP BY id, gender)
  WHERE place = 1
),
top_medical_school AS (
  SELECT id, medical_school FROM (SELECT id, medical_school, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, medical_school) AS place FROM records WHERE medical_school <> '' GROUP BY id, medical_school)
  WHERE place = 1
),
top_graduation_year AS (
  SELECT id, graduation_year FROM (SELECT id, graduation_year, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, graduation_year) AS place FROM records WHERE graduation_year <> '' GROUP BY id, graduation_year)
  WHERE place = 1
),
top_primary_specialty AS (
  SELECT id, primary_specialty FROM (SELECT id, primary_specialty, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, primary_specialty) AS place FROM records WHERE primary_specialty <> '' GROUP BY id, primary_specialty)
  WHERE place = 1
),
hospital_lists AS (SELECT id, list(ccn ORDER BY ccn) AS hospitals FROM (
  SELECT id, ccn_1 AS ccn FROM records WHERE ccn_1 <> ''
  UNION SELECT id, ccn_2 AS ccn FROM records WHERE ccn_2 <> ''
  UNION SELECT id, ccn_3 AS ccn FROM records WHERE ccn_3 <> ''
  UNION SELECT id, ccn_4 AS ccn FROM records WHERE ccn_4 <> ''
  UNION SELECT id, ccn_5 AS ccn FROM records WHERE ccn_5 <> ''
) GROUP BY id),
address_lists AS (
  SELECT id, list(struct_pack(line1_street, city, state, zip_code) ORDER BY line1_street, city, state, zip_code) AS addresses
  FROM (SELECT DISTINCT id, line1_street, city, state, zip_code FROM records WHERE line1_street || city || state || zip_code <> '') GROUP BY id
),
group_lists AS (
  SELECT id, list(group_id ORDER BY group_id) AS group_ids
  FROM (SELECT DISTINCT id, CASE WHEN regexp_full_match(group_pac_id, '[+-]?[0-9]+') THEN TRY_CAST(group_pac_id AS BIGINT) END AS group_id FROM records) WHERE group_id IS NOT NULL GROUP BY id
),
totals AS (SELECT id, count(*) AS rows FROM records GROUP BY id)
SELECT id AS npi, rows, coalesce(last_name, '') AS last_name, coalesce(first_name, '') AS first_name, coalesce(gender, '') AS gender, coalesce(medical_school, '') AS medical_school, coalesce(graduation_year, '') AS graduation_year, coalesce(primary_specialty, '') AS primary_specialty,
       coalesce(group_ids, []) AS group_ids, coalesce(hospitals, []) AS hospitals, coalesce(addresses, []) AS addresses
FROM totals LEFT JOIN top_last_name USING (id) LEFT JOIN top_first_name USING (id) LEFT JOIN top_gender USING (id) LEFT JOIN top_medical_school USING (id) LEFT JOIN top_graduation_year USING (id) LEFT JOIN top_primary_specialty USING (id)
  LEFT JOIN group_lists USING (id) LEFT JOIN hospital_lists USING (id) LEFT JOIN address_lists USING (id)
