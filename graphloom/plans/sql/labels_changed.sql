-- Whether the first join-method round changed a label.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add')
SELECT count(*)::BIGINT AS n_changed, count(*) > 0 AS changed FROM (SELECT m.d AS id, least(m.d, min(m.s)) AS label FROM (SELECT a AS s, b AS d FROM cur UNION ALL SELECT b, a FROM cur) m WHERE m.s IN (SELECT account_id FROM accounts) AND m.d IN (SELECT account_id FROM accounts) GROUP BY m.d) WHERE label <> id
