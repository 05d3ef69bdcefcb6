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
)
SELECT npi, group_pac_id, line1_street, occurrences FROM (
  SELECT *, count(*) AS occurrences FROM records GROUP BY ALL
) WHERE occurrences > 1
