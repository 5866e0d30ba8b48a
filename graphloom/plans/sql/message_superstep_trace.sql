-- Labels of all vertices after every superstep, and how many a message lowered.
WITH RECURSIVE ev AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, event_time, event_id, action
  FROM friend_edges
), ranked AS (
  SELECT a, b, action,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn
  FROM ev
), cur AS (SELECT a, b FROM ranked WHERE rn = 1 AND action = 'add'),
verts AS (SELECT account_id AS id FROM accounts UNION SELECT a FROM cur UNION SELECT b FROM cur),
u AS (SELECT a AS s, b AS d FROM cur UNION SELECT b, a FROM cur),
seeds AS (
  SELECT id, coalesce(min(label), id) AS label
  FROM verts LEFT JOIN label_snapshots ON vertex_id = id AND run_id = 2 GROUP BY id
), steps(superstep, id, label, received) AS (
  SELECT 0, id, label, TRUE FROM seeds
  UNION ALL
  SELECT superstep + 1, id, least(label, offer), coalesce(offer < label, FALSE)
  FROM (
    SELECT v.superstep, v.id, v.label, min(f.label) AS offer, any_value(v.going) AS going
    FROM (SELECT *, bool_or(received) OVER () AS going FROM steps) AS v
    LEFT JOIN u ON u.s = v.id LEFT JOIN steps AS f ON f.id = u.d
    GROUP BY v.superstep, v.id, v.label
  ) WHERE going
)
SELECT superstep::INTEGER AS superstep, count(*) AS n_vertices, count(*) FILTER (received) AS n_received
FROM steps WHERE superstep > 0 GROUP BY superstep
