WITH members AS (
  SELECT DISTINCT release_month,
         CASE WHEN regexp_full_match(group_pac_id, '[+-]?[0-9]+') THEN TRY_CAST(group_pac_id AS BIGINT) END AS group_id,
         CASE WHEN regexp_full_match(npi, '[+-]?[0-9]+') THEN TRY_CAST(npi AS BIGINT) END AS npi_id
  FROM provider_releases
  WHERE coalesce(credential, '') IN ('', 'MD', 'DO') AND (coalesce(primary_specialty, '') = '' OR NOT (contains(coalesce(primary_specialty, ''), 'AUDIOLOGIST') OR contains(coalesce(primary_specialty, ''), 'MIDWIFE') OR contains(coalesce(primary_specialty, ''), 'OPTOMETRY') OR contains(coalesce(primary_specialty, ''), 'PHILOSOPHY') OR contains(coalesce(primary_specialty, ''), 'WORKER') OR contains(coalesce(primary_specialty, ''), 'PRACTITIONER') OR contains(coalesce(primary_specialty, ''), 'ASSISTANT') OR contains(coalesce(primary_specialty, ''), 'THERAPIST') OR contains(coalesce(primary_specialty, ''), 'NURSE') OR contains(coalesce(primary_specialty, ''), 'NUTRITIONIST')))
),
months AS (
  SELECT release_month, lag(release_month) OVER (ORDER BY release_month) AS previous_month
  FROM (SELECT DISTINCT release_month FROM provider_releases WHERE release_month IS NOT NULL)
),
here AS (
  SELECT m.release_month, a.group_id, a.npi_id FROM months m JOIN members a ON a.release_month = m.release_month
  WHERE m.previous_month IS NOT NULL AND a.group_id IS NOT NULL AND a.npi_id IS NOT NULL
),
earlier AS (
  SELECT m.release_month, a.group_id, a.npi_id FROM months m JOIN members a ON a.release_month = m.previous_month
  WHERE a.group_id IS NOT NULL AND a.npi_id IS NOT NULL
)
SELECT release_month, group_id, count(h.npi_id) AS members,
       count(*) FILTER (WHERE e.npi_id IS NULL) AS joined, count(*) FILTER (WHERE h.npi_id IS NULL) AS departed
FROM (SELECT *, npi_id AS n FROM here) h FULL JOIN (SELECT *, npi_id AS n FROM earlier) e USING (release_month, group_id, n)
GROUP BY release_month, group_id
