-- Smallest id per component over the good lines of all edge files.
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
verts AS (SELECT src AS id FROM good UNION SELECT dst FROM good),
u AS (SELECT src AS s, dst AS d FROM good UNION SELECT dst, src FROM good),
reach(id, label) AS (
  SELECT id, id FROM verts
  UNION
  SELECT u.d, reach.label FROM reach JOIN u ON u.s = reach.id WHERE reach.label < u.d
)
SELECT id, min(label) AS label FROM reach GROUP BY id
