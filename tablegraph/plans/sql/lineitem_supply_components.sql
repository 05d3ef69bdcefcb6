WITH RECURSIVE li AS (
  SELECT 2 * l_partkey AS a, 2 * l_suppkey + 1 AS b FROM lineitem WHERE l_quantity = 50 AND l_returnflag = 'R'
),
verts AS (SELECT a AS id FROM li WHERE a IS NOT NULL UNION SELECT b FROM li WHERE b IS NOT NULL),
e AS (
  SELECT a AS src, b AS dst FROM li WHERE a IS NOT NULL AND b IS NOT NULL
  UNION SELECT b, a FROM li WHERE a IS NOT NULL AND b IS NOT NULL
),
reach(id, r) AS (
  SELECT id, id FROM verts
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON reach.r = e.src
)
SELECT id, min(r) AS cluster_id FROM reach GROUP BY id
