-- Size, largest component, triangles and clustering of all edge files together.
WITH RECURSIVE tokens AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM edge_lines),
good AS (
  SELECT try_cast(t[1] AS BIGINT) AS src, try_cast(t[2] AS BIGINT) AS dst FROM tokens
  WHERE regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
), verts AS (SELECT src AS id FROM good WHERE dst IS NOT NULL UNION SELECT dst FROM good WHERE src IS NOT NULL),
u AS (SELECT src AS s, dst AS d FROM good WHERE src <> dst UNION SELECT dst, src FROM good WHERE src <> dst),
deg AS (SELECT id, count(u.d) AS d FROM verts LEFT JOIN u ON u.s = id GROUP BY id),
tri AS (
  SELECT x.s AS id, count(*) // 2 AS t FROM u AS x JOIN u AS y ON y.s = x.d JOIN u AS z ON z.s = y.d AND z.d = x.s
  GROUP BY x.s
), reach(id, label) AS (
  SELECT id, id FROM verts
  UNION
  SELECT u.d, reach.label FROM reach JOIN u ON u.s = reach.id WHERE reach.label < u.d
), cc AS (SELECT id, min(label) AS label FROM reach GROUP BY id),
biggest AS (
  SELECT count(*) AS v, (sum(d) // 2)::BIGINT AS p FROM cc JOIN deg USING (id) GROUP BY label ORDER BY v DESC, p DESC LIMIT 1
), each AS (SELECT id, d, coalesce(t, 0) AS t, d * (d - 1) / 2 AS possible FROM deg LEFT JOIN tri USING (id))
SELECT count(*) AS n_vertices, coalesce(sum(d) // 2, 0)::BIGINT AS n_pairs,
       coalesce((SELECT v FROM biggest), 0) AS largest_vertices, coalesce((SELECT p FROM biggest), 0) AS largest_pairs,
       coalesce(sum(t) // 3, 0)::BIGINT AS n_triangles,
       coalesce(avg(CASE WHEN d < 2 THEN 0 ELSE t / possible END), 0)::DOUBLE AS avg_clustering,
       coalesce(CASE WHEN sum(possible) > 0 THEN sum(t) / sum(possible) ELSE 0 END, 0)::DOUBLE AS closed_share
FROM each
