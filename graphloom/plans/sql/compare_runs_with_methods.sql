-- Join-method labels against smallest-id labels.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add'),
verts AS (SELECT account_id AS id FROM accounts UNION SELECT a FROM cur UNION SELECT b FROM cur),
u AS (SELECT a AS s, b AS d FROM cur UNION SELECT b, a FROM cur),
reach(id, label) AS (
  SELECT id, id FROM verts
  UNION
  SELECT u.d, reach.label FROM reach JOIN u ON u.s = reach.id WHERE reach.label < u.d
), cc AS (SELECT id, min(label) AS label FROM reach GROUP BY id),
acc AS (SELECT account_id AS id FROM accounts),
ae AS (SELECT a, b FROM cur WHERE a IN (SELECT id FROM acc) AND b IN (SELECT id FROM acc)),
kept AS (SELECT a AS id FROM ae UNION SELECT b FROM ae),
ua AS (SELECT a AS s, b AS d FROM ae UNION SELECT b, a FROM ae),
jreach(id, label) AS (
  SELECT id, id FROM kept
  UNION
  SELECT ua.d, jreach.label FROM jreach JOIN ua ON ua.s = jreach.id WHERE jreach.label < ua.d
), jlab AS (SELECT id, min(label) AS label FROM jreach GROUP BY id),
ends AS (SELECT a AS id FROM cur UNION SELECT b FROM cur),
joined AS (
  SELECT id, label FROM jlab
  UNION ALL
  SELECT id, 1111 FROM ends WHERE id NOT IN (SELECT id FROM jlab)
)
SELECT coalesce(j.id, c.id) AS id, j.label AS join_label, c.label AS builtin_label, coalesce(j.label = c.label, false) AS agree FROM joined j FULL OUTER JOIN cc c ON j.id = c.id
