-- Hops from the best-connected vertex, one frontier a round.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b FROM ranked WHERE rn = 1 AND action = 'add'),
verts AS (SELECT account_id AS id FROM accounts UNION SELECT a FROM cur UNION SELECT b FROM cur),
u AS (SELECT a AS s, b AS d FROM cur UNION SELECT b, a FROM cur),
start AS (
  SELECT id FROM verts LEFT JOIN u ON u.s = id AND u.d <> id
  GROUP BY id ORDER BY count(u.d) DESC, id LIMIT 1
), reach(id, hops) AS (
  SELECT id, 0 FROM start
  UNION
  SELECT u.d, reach.hops + 1 FROM reach JOIN u ON u.s = reach.id WHERE reach.hops < 40
)
SELECT verts.id, min(reach.hops)::INTEGER AS hops FROM verts LEFT JOIN reach ON reach.id = verts.id GROUP BY verts.id
