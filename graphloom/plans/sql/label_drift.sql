-- Run 2 labels against the current components.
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
prev AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 2 GROUP BY vertex_id)
SELECT coalesce(prev.id, cc.id) AS id, prev.label AS previous, cc.label AS current, CASE WHEN prev.id IS NULL THEN 'new' WHEN cc.id IS NULL THEN 'gone' WHEN prev.label = cc.label THEN 'same' ELSE 'changed' END AS status FROM prev FULL OUTER JOIN cc ON prev.id = cc.id
