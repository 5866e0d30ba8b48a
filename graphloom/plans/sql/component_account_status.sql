-- Per component: size, accounts by status, members without an account.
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
), cc AS (SELECT id, min(label) AS label FROM reach GROUP BY id)
SELECT label, count(*)::BIGINT AS size, count(*) FILTER (WHERE status = 'active')::BIGINT AS n_active, count(*) FILTER (WHERE status = 'suspended')::BIGINT AS n_suspended, count(*) FILTER (WHERE status = 'deactivated')::BIGINT AS n_deactivated, count(*) FILTER (WHERE status IS NULL)::BIGINT AS n_unknown FROM cc LEFT JOIN accounts ON accounts.account_id = cc.id GROUP BY label
