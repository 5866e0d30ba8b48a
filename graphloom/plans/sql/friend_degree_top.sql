-- The 100 vertices with the most distinct current friends.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add')
SELECT (row_number() OVER (ORDER BY degree DESC, id))::INTEGER AS position, id, degree FROM (SELECT id, count(*)::BIGINT AS degree FROM (SELECT a AS id FROM cur WHERE a <> b UNION ALL SELECT b FROM cur WHERE a <> b) GROUP BY id) ORDER BY degree DESC, id LIMIT 100
