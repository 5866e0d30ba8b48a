-- Components of every pair that was ever added.
WITH RECURSIVE p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edges WHERE action = 'add'),
verts AS (SELECT a AS id FROM p UNION SELECT b FROM p),
u AS (SELECT a AS s, b AS d FROM p UNION SELECT b, a FROM p),
reach(id, label) AS (
  SELECT id, id FROM verts
  UNION
  SELECT u.d, reach.label FROM reach JOIN u ON u.s = reach.id WHERE reach.label < u.d
)
SELECT id, min(label) AS label FROM reach GROUP BY id
