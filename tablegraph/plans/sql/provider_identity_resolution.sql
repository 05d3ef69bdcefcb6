WITH RECURSIVE texts AS (
  SELECT trim(coalesce(npi, ''), ' ') AS npi, trim(coalesce(pac_id, ''), ' ') AS pac_id, trim(coalesce(enrollment_id, ''), ' ') AS enrollment_id
  FROM provider_records
),
ids AS (
  SELECT
    CASE WHEN regexp_full_match(npi, '[0-9]{10}') THEN npi END AS npi,
    CASE WHEN regexp_full_match(pac_id, '[0-9]{10}') THEN pac_id END AS pac_id,
    CASE WHEN regexp_full_match(enrollment_id, 'I[0-9]{13}') THEN enrollment_id END AS enrollment_id,
    count(*) AS n
  FROM texts
  GROUP BY ALL
),
keyed AS (SELECT *, list_filter(['1npi:' || npi, '2pac_id:' || pac_id, '3enrollment_id:' || enrollment_id], lambda x: x IS NOT NULL) AS keys FROM ids),
edges AS (SELECT DISTINCT a.k AS src, b.k AS dst FROM keyed, unnest(keys) a(k), unnest(keys) b(k)),
reach(k, v) AS (
  SELECT src, src FROM edges
  UNION
  SELECT reach.k, edges.dst FROM reach JOIN edges ON reach.v = edges.src
),
labels AS (SELECT k, min(v) AS provider FROM reach GROUP BY k)
SELECT
  substr(provider, 2) AS provider_id,
  coalesce(list_sort(list(DISTINCT npi) FILTER (npi IS NOT NULL)), []) AS npis,
  coalesce(list_sort(list(DISTINCT pac_id) FILTER (pac_id IS NOT NULL)), []) AS pac_ids,
  coalesce(list_sort(list(DISTINCT enrollment_id) FILTER (enrollment_id IS NOT NULL)), []) AS enrollment_ids,
  sum(n)::BIGINT AS rows,
  coalesce(sum(n) FILTER (npi IS NULL), 0)::BIGINT AS rows_without_npi
FROM keyed JOIN labels ON labels.k = keyed.keys[1]
GROUP BY provider
