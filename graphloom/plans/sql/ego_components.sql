-- Per edge file: vertices, distinct pairs, components, largest component.
WITH RECURSIVE t AS (
  SELECT line_id, file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
  FROM edge_lines
), v AS (
  SELECT file, tok, coalesce(
      len(tok) >= 2
      AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL,
      false) AS valid
  FROM t
), good AS (SELECT file, TRY_CAST(tok[1] AS BIGINT) AS src, TRY_CAST(tok[2] AS BIGINT) AS dst FROM v WHERE valid),
verts AS (SELECT file, src AS id FROM good UNION SELECT file, dst FROM good),
u AS (SELECT file, src AS s, dst AS d FROM good UNION SELECT file, dst, src FROM good),
reach(file, id, label) AS (
  SELECT file, id, id FROM verts
  UNION
  SELECT u.file, u.d, reach.label FROM reach JOIN u ON u.file = reach.file AND u.s = reach.id
  WHERE reach.label < u.d
), cc AS (SELECT file, id, min(label) AS label FROM reach GROUP BY file, id),
sizes AS (SELECT file, label, count(*) AS size FROM cc GROUP BY file, label),
pairs AS (SELECT file, count(*)::BIGINT AS n_pairs FROM (SELECT DISTINCT file, least(src, dst), greatest(src, dst) FROM good) GROUP BY file)
SELECT sizes.file, sum(size)::BIGINT AS n_vertices, any_value(n_pairs) AS n_pairs, count(*)::BIGINT AS n_components, max(size)::BIGINT AS largest FROM sizes JOIN pairs USING (file) GROUP BY sizes.file
