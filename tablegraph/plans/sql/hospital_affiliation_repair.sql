WITH slots AS (
  SELECT coalesce(ccn_1, '') AS ccn, coalesce(lbn_1, '') AS lbn FROM provider_records
  UNION ALL SELECT coalesce(ccn_2, '') AS ccn, coalesce(lbn_2, '') AS lbn FROM provider_records
  UNION ALL SELECT coalesce(ccn_3, '') AS ccn, coalesce(lbn_3, '') AS lbn FROM provider_records
  UNION ALL SELECT coalesce(ccn_4, '') AS ccn, coalesce(lbn_4, '') AS lbn FROM provider_records
  UNION ALL SELECT coalesce(ccn_5, '') AS ccn, coalesce(lbn_5, '') AS lbn FROM provider_records
),
pairs AS (SELECT ccn, lbn, count(*) AS pairs FROM slots WHERE ccn <> '' OR lbn <> '' GROUP BY ccn, lbn),
candidates AS (
  SELECT DISTINCT p.ccn, p.lbn, r.ccn AS candidate, levenshtein(p.ccn, r.ccn) AS edits
  FROM pairs p JOIN hospital_registry r ON upper(trim(p.lbn, ' ')) = upper(trim(r.hospital_name, ' '))
  WHERE trim(p.lbn, ' ') <> '' AND p.ccn NOT IN (SELECT ccn FROM hospital_registry WHERE ccn IS NOT NULL)
),
nearest AS (
  SELECT ccn, lbn, count(*) AS hospitals, min(candidate) AS candidate FROM candidates c
  WHERE edits = (SELECT min(edits) FROM candidates d WHERE d.ccn = c.ccn AND d.lbn = c.lbn)
  GROUP BY ccn, lbn
)
SELECT p.ccn, p.lbn, p.pairs,
       CASE WHEN k.ccn IS NOT NULL THEN 'id' WHEN n.ccn IS NULL THEN 'none' WHEN n.hospitals = 1 THEN 'name' ELSE 'ambiguous' END AS method,
       CASE WHEN k.ccn IS NOT NULL THEN k.ccn WHEN n.hospitals = 1 THEN n.candidate END AS registry_ccn
FROM pairs p LEFT JOIN (SELECT DISTINCT ccn FROM hospital_registry) k ON k.ccn = p.ccn
  LEFT JOIN nearest n ON n.ccn = p.ccn AND n.lbn = p.lbn
