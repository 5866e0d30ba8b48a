-- One superstep over the seeds.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action, event_time,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b, event_time AS since FROM ranked WHERE rn = 1 AND action = 'add'),
verts AS (SELECT account_id AS id FROM accounts UNION SELECT a FROM cur UNION SELECT b FROM cur),
run2 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 2 GROUP BY vertex_id),
seeds AS (SELECT verts.id, coalesce(run2.label, verts.id) AS seed FROM verts LEFT JOIN run2 ON run2.id = verts.id),
msgs AS (
  SELECT CASE WHEN sa.seed > sb.seed THEN cur.a ELSE cur.b END AS id, least(sa.seed, sb.seed) AS msg
  FROM cur JOIN seeds sa ON sa.id = cur.a JOIN seeds sb ON sb.id = cur.b
  WHERE sa.seed <> sb.seed
)
SELECT seeds.id, least(seeds.seed, min(msgs.msg)) AS label FROM seeds LEFT JOIN msgs ON msgs.id = seeds.id GROUP BY seeds.id, seeds.seed
