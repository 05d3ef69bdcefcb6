WITH reg AS (
  SELECT coalesce(ccn, '') AS ccn, coalesce(hospital_name, '') AS hospital_name, coalesce(city, '') AS city,
         coalesce(state, '') AS state, coalesce(hospital_type, '') AS hospital_type,
         coalesce(CAST(beds AS VARCHAR), '') AS beds,
         coalesce(strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S')
                  || CASE WHEN epoch_us(updated_at) % 1000000 <> 0
                          THEN '.' || lpad(CAST(epoch_us(updated_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END, '') AS updated_at
  FROM hospital_registry
),
cells AS (
  UNPIVOT (SELECT ccn, hospital_name, city, state, hospital_type, beds, updated_at FROM reg) ON ccn, hospital_name, city, state, hospital_type, beds, updated_at INTO NAME column_name VALUE value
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
