-- R-MAT draws bit by bit; a run keeps its first distinct pairs in draw order.
WITH runs AS (
  SELECT run_id, seed, requested_edges AS m,
         length(bin(greatest(requested_vertices, 2) - 1)) - 1 AS levels
  FROM sweep_runs
), draws AS (
  SELECT run_id, seed, m, levels, unnest(range(2 * m + 1000)) AS i FROM runs
), bits AS (
  SELECT run_id, m, levels, i, l, ('0x' || substr(md5(seed || ':' || i || ':' || l), 1, 8))::BIGINT % 100 AS u
  FROM (SELECT *, unnest(range(levels)) AS l FROM draws)
), pairs AS (
  SELECT run_id, m, i,
         (1 << levels) + sum(CASE WHEN (u >= 45 AND u < 60) OR u >= 75 THEN 1 << (levels - 1 - l) ELSE 0 END) AS src,
         (1 << levels) + sum(CASE WHEN u >= 60 THEN 1 << (levels - 1 - l) ELSE 0 END) AS dst
  FROM bits GROUP BY run_id, m, levels, i
), firsts AS (SELECT run_id, m, src, dst, min(i) AS i FROM pairs GROUP BY run_id, m, src, dst)
SELECT run_id, src::BIGINT AS src, dst::BIGINT AS dst FROM firsts
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY i) <= m
