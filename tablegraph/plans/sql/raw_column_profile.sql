WITH records AS (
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
cells AS (
  UNPIVOT (SELECT npi, pac_id, enrollment_id, last_name, first_name, gender, credential, medical_school, graduation_year, primary_specialty, secondary_specialties, organization_legal_name, group_pac_id, group_member_count, line1_street, line2_street, city, state, zip_code, phone, ccn_1, lbn_1, ccn_2, lbn_2, ccn_3, lbn_3, ccn_4, lbn_4, ccn_5, lbn_5, accepts_assignment FROM records) ON npi, pac_id, enrollment_id, last_name, first_name, gender, credential, medical_school, graduation_year, primary_specialty, secondary_specialties, organization_legal_name, group_pac_id, group_member_count, line1_street, line2_street, city, state, zip_code, phone, ccn_1, lbn_1, ccn_2, lbn_2, ccn_3, lbn_3, ccn_4, lbn_4, ccn_5, lbn_5, accepts_assignment INTO NAME column_name VALUE value
),
counts AS (
  SELECT column_name, value, count(*) AS value_count FROM cells GROUP BY ALL
),
stats AS (
  SELECT column_name, count(*) AS distinct_count,
         CAST(coalesce(sum(value_count) FILTER (WHERE x IS NOT NULL), 0) AS BIGINT) AS numeric_cells,
         sum(x * value_count) AS total
  FROM (SELECT *, CASE WHEN isfinite(CASE WHEN regexp_full_match(value, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x00-\x20]*')
          THEN TRY_CAST(regexp_extract(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END) THEN CASE WHEN regexp_full_match(value, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x00-\x20]*')
          THEN TRY_CAST(regexp_extract(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END END AS x FROM counts)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) AS pos FROM counts
),
top AS (
  SELECT column_name, list(value ORDER BY pos) AS top_values, list(value_count ORDER BY pos) AS top_counts
  FROM ranked WHERE pos <= 10 GROUP BY ALL
)
SELECT t.column_name, t.top_values, t.top_counts, s.distinct_count,
       CASE WHEN s.numeric_cells > 0 THEN s.total / s.numeric_cells ELSE 0.0 END AS mean
FROM top t JOIN stats s ON t.column_name IS NOT DISTINCT FROM s.column_name
