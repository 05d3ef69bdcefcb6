WITH RECURSIVE records AS (
  SELECT release_month,
    coalesce(npi, '') AS npi,
    coalesce(pac_id, '') AS pac_id,
    coalesce(enrollment_id, '') AS enrollment_id,
    coalesce(gender, '') AS gender,
    coalesce(medical_school, '') AS medical_school,
    coalesce(graduation_year, '') AS graduation_year,
    coalesce(primary_specialty, '') AS primary_specialty,
    coalesce(organization_legal_name, '') AS organization_legal_name,
    coalesce(group_pac_id, '') AS group_pac_id,
    coalesce(group_member_count, '') AS group_member_count,
    coalesce(line1_street, '') AS line1_street,
    coalesce(city, '') AS city,
    coalesce(state, '') AS state,
    coalesce(zip_code, '') AS zip_code,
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
    coalesce(credential, '') AS credential
  FROM provider_releases WHERE release_month IS NOT NULL
),
clean AS (
  SELECT DISTINCT release_month, npi, pac_id, enrollment_id, gender, medical_school, graduation_year, primary_specialty, organization_legal_name, group_pac_id, group_member_count, line1_street, city, state, zip_code, ccn_1, lbn_1, ccn_2, lbn_2, ccn_3, lbn_3, ccn_4, lbn_4, ccn_5, lbn_5
  FROM records
  WHERE credential IN ('', 'MD', 'DO') AND (primary_specialty = '' OR NOT (contains(primary_specialty, 'AUDIOLOGIST') OR contains(primary_specialty, 'MIDWIFE') OR contains(primary_specialty, 'OPTOMETRY') OR contains(primary_specialty, 'PHILOSOPHY') OR contains(primary_specialty, 'WORKER') OR contains(primary_specialty, 'PRACTITIONER') OR contains(primary_specialty, 'ASSISTANT') OR contains(primary_specialty, 'THERAPIST') OR contains(primary_specialty, 'NURSE') OR contains(primary_specialty, 'NUTRITIONIST')))
),
months AS (
  SELECT release_month, row_number() OVER (ORDER BY release_month) AS place, lead(release_month) OVER (ORDER BY release_month) AS next_month
  FROM (SELECT DISTINCT release_month FROM provider_releases WHERE release_month IS NOT NULL)
),
pairs AS (SELECT DISTINCT release_month AS g, CASE WHEN regexp_full_match(npi, '[+-]?[0-9]+') THEN TRY_CAST(npi AS BIGINT) END AS a, CASE WHEN regexp_full_match(group_pac_id, '[+-]?[0-9]+') THEN TRY_CAST(group_pac_id AS BIGINT) END AS b FROM clean),
verts AS (
  SELECT DISTINCT m.release_month AS g, v.id
  FROM months m JOIN (SELECT g, a AS id FROM pairs UNION SELECT g, b FROM pairs) v ON v.g <= m.release_month WHERE v.id IS NOT NULL
),
e AS (
  SELECT DISTINCT m.release_month AS g, x.src, x.dst
  FROM months m JOIN (SELECT g, a AS src, b AS dst FROM pairs UNION SELECT g, b, a FROM pairs) x ON x.g <= m.release_month
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
reach(g, r, v) AS (
  SELECT g, id, id FROM verts
  UNION
  SELECT reach.g, reach.r, e.dst FROM reach JOIN e ON reach.g = e.g AND reach.v = e.src WHERE e.dst > reach.r
),
labels AS (SELECT g, v AS id, min(r) AS cluster_id FROM reach GROUP BY g, v)
SELECT l.g AS release_month, l.id, l.cluster_id, p.cluster_id AS previous_cluster_id
FROM labels l LEFT JOIN (SELECT next_month, id, cluster_id FROM labels JOIN months ON g = release_month) p ON p.next_month = l.g AND p.id = l.id
WHERE p.cluster_id IS DISTINCT FROM l.cluster_id
