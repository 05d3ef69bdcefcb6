WITH RECURSIVE records AS (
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
clean AS (
  SELECT DISTINCT npi, pac_id, enrollment_id, gender, medical_school, graduation_year, primary_specialty, organization_legal_name, group_pac_id, group_member_count, line1_street, city, state, zip_code, ccn_1, lbn_1, ccn_2, lbn_2, ccn_3, lbn_3, ccn_4, lbn_4, ccn_5, lbn_5
  FROM records
  WHERE credential IN ('', 'MD', 'DO') AND (primary_specialty = '' OR NOT (contains(primary_specialty, 'AUDIOLOGIST') OR contains(primary_specialty, 'MIDWIFE') OR contains(primary_specialty, 'OPTOMETRY') OR contains(primary_specialty, 'PHILOSOPHY') OR contains(primary_specialty, 'WORKER') OR contains(primary_specialty, 'PRACTITIONER') OR contains(primary_specialty, 'ASSISTANT') OR contains(primary_specialty, 'THERAPIST') OR contains(primary_specialty, 'NURSE') OR contains(primary_specialty, 'NUTRITIONIST')))
),
pairs AS (SELECT CASE WHEN regexp_full_match(npi, '[+-]?[0-9]+') THEN TRY_CAST(npi AS BIGINT) END AS a, CASE WHEN regexp_full_match(group_pac_id, '[+-]?[0-9]+') THEN TRY_CAST(group_pac_id AS BIGINT) END AS b FROM clean),
verts AS (SELECT a AS id FROM pairs WHERE a IS NOT NULL UNION SELECT b FROM pairs WHERE b IS NOT NULL),
directed AS (
  SELECT a AS src, b AS dst FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL
  SELECT b AS src, a AS dst FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
),
e AS (SELECT DISTINCT src, dst FROM directed WHERE src <> dst),
reach(r, v) AS (
  SELECT id, id FROM verts
  UNION
  SELECT reach.r, e.dst FROM reach JOIN e ON reach.v = e.src WHERE e.dst > reach.r
),
labels AS (SELECT v AS id, min(r) AS cluster_id FROM reach GROUP BY v),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM labels GROUP BY cluster_id)
SELECT cluster_size, count(*) AS components, cluster_size * count(*) AS vertices FROM sizes GROUP BY cluster_size
