-- Current pairs with both ends labelled in run 2.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add'),
run2 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 2 GROUP BY vertex_id)
SELECT cur.a AS src, cur.b AS dst, ra.label AS src_label, rb.label AS dst_label FROM cur JOIN run2 ra ON ra.id = cur.a JOIN run2 rb ON rb.id = cur.b
