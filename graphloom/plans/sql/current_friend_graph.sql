-- Current friendships: latest event per unordered pair is 'add'.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add')
SELECT a, b, since FROM cur
