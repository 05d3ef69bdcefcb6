WITH RECURSIVE li AS (SELECT 2 * l_partkey AS a, 2 * l_suppkey + 1 AS b FROM lineitem),
verts AS (SELECT a AS id FROM li WHERE a IS NOT NULL UNION SELECT b FROM li WHERE b IS NOT NULL),
directed AS (
  SELECT a AS src, b AS dst FROM li WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL
  SELECT b AS src, a AS dst FROM li WHERE a IS NOT NULL AND b IS NOT NULL
),
w AS (
  SELECT src, dst, count(*) AS m, sum(count(*)) OVER (PARTITION BY src) AS deg FROM directed GROUP BY src, dst
),
deltas(r, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM verts
  UNION ALL
  SELECT d.r + 1, w.dst, 0.85 * sum(d.delta * w.m / w.deg)
  FROM deltas d JOIN w ON d.id = w.src
  WHERE d.delta > 0.001
  GROUP BY d.r + 1, w.dst
),
ranks AS (SELECT id, sum(delta) AS page_rank FROM deltas GROUP BY id)
SELECT id, round(page_rank, 9) AS page_rank FROM ranks
