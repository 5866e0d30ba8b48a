-- Vertices and distinct labels per method on the completed graph.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add'),
verts AS (SELECT account_id AS id, account_id AS seed FROM accounts
          UNION ALL
          SELECT id, 9223372036854775807 FROM (SELECT a AS id FROM cur UNION SELECT b FROM cur)
          WHERE id NOT IN (SELECT account_id FROM accounts)),
u AS (SELECT a AS s, b AS d FROM cur UNION SELECT b, a FROM cur),
sreach(id, label) AS (
  SELECT id, seed FROM verts
  UNION
  SELECT u.d, sreach.label FROM sreach JOIN u ON u.s = sreach.id JOIN verts ON verts.id = u.d
  WHERE sreach.label < verts.seed
), slab AS (SELECT id, min(label) AS label FROM sreach GROUP BY id),
ireach(id, label) AS (
  SELECT id, id FROM verts
  UNION
  SELECT u.d, ireach.label FROM ireach JOIN u ON u.s = ireach.id WHERE ireach.label < u.d
), ilab AS (SELECT id, min(label) AS label FROM ireach GROUP BY id),
ends AS (SELECT a AS id FROM cur UNION SELECT b FROM cur)
SELECT 'join' AS method, count(*)::BIGINT AS n_vertices, count(DISTINCT label)::BIGINT AS n_components FROM slab WHERE id IN (SELECT id FROM ends)
UNION ALL SELECT 'messages', count(*)::BIGINT, count(DISTINCT label)::BIGINT FROM slab
UNION ALL SELECT 'builtin', count(*)::BIGINT, count(DISTINCT label)::BIGINT FROM ilab
