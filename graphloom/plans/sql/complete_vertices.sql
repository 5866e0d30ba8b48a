-- Run 2 labels completed with current endpoints (label 1111).
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add'),
run2 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 2 GROUP BY vertex_id)
SELECT id, label FROM run2 UNION ALL SELECT id, 1111 FROM (SELECT a AS id FROM cur UNION SELECT b FROM cur) WHERE id NOT IN (SELECT id FROM run2)
