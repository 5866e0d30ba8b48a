-- Components that hold suspended accounts, before and after these are taken out.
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
gone AS (SELECT DISTINCT account_id AS id FROM accounts WHERE status = 'suspended'),
kept AS (SELECT id FROM verts WHERE id NOT IN (SELECT id FROM gone)),
k AS (SELECT s, d FROM u WHERE s IN (SELECT id FROM kept) AND d IN (SELECT id FROM kept)),
whole(id, label) AS (
  SELECT id, id FROM verts
  UNION
  SELECT u.d, whole.label FROM whole JOIN u ON u.s = whole.id WHERE whole.label < u.d
), parts(id, piece) AS (
  SELECT id, id FROM kept
  UNION
  SELECT k.d, parts.piece FROM parts JOIN k ON k.s = parts.id WHERE parts.piece < k.d
), w AS (SELECT id, min(label) AS label FROM whole GROUP BY id),
p AS (SELECT id, min(piece) AS piece FROM parts GROUP BY id),
sizes AS (SELECT label, piece, count(*) AS n FROM w LEFT JOIN p USING (id) GROUP BY label, piece)
SELECT label, sum(n)::BIGINT AS size, coalesce(sum(n) FILTER (piece IS NULL), 0)::BIGINT AS n_removed,
       count(piece) AS n_pieces, coalesce(max(n) FILTER (piece IS NOT NULL), 0) AS largest_piece
FROM sizes GROUP BY label HAVING n_removed > 0
