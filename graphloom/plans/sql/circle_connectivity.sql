-- Per circle: members, members in the ego's file, connected pieces among members.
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
ge AS (SELECT TRY_CAST(regexp_extract(file, '^(.*)\.edges$', 1) AS BIGINT) AS ego_id, src, dst FROM good),
m AS (SELECT DISTINCT circle_row_id, ego_id, unnest(members) AS id FROM ego_circles),
mm AS (SELECT * FROM m WHERE id IS NOT NULL),
infile AS (SELECT DISTINCT ego_id, src AS id FROM ge UNION SELECT ego_id, dst FROM ge),
inner_e AS (
  SELECT ms.circle_row_id, ge.src, ge.dst FROM ge
  JOIN mm ms ON ms.ego_id = ge.ego_id AND ms.id = ge.src
  JOIN mm md ON md.circle_row_id = ms.circle_row_id AND md.id = ge.dst
),
u AS (SELECT circle_row_id, src AS s, dst AS d FROM inner_e UNION SELECT circle_row_id, dst, src FROM inner_e),
reach(circle_row_id, id, label) AS (
  SELECT circle_row_id, id, id FROM mm
  UNION
  SELECT u.circle_row_id, u.d, reach.label FROM reach
  JOIN u ON u.circle_row_id = reach.circle_row_id AND u.s = reach.id WHERE reach.label < u.d
),
cc AS (SELECT circle_row_id, id, min(label) AS label FROM reach GROUP BY 1, 2),
pieces AS (SELECT circle_row_id, count(DISTINCT label)::BIGINT AS n_pieces FROM cc GROUP BY 1),
seen AS (
  SELECT mm.circle_row_id, count(*)::BIGINT AS n_members, count(infile.id)::BIGINT AS n_in_file
  FROM mm LEFT JOIN infile ON infile.ego_id = mm.ego_id AND infile.id = mm.id GROUP BY 1
)
SELECT c.circle_row_id, c.ego_id, c.circle, coalesce(seen.n_members, 0)::BIGINT AS n_members, coalesce(seen.n_in_file, 0)::BIGINT AS n_in_file, coalesce(pieces.n_pieces, 0)::BIGINT AS n_pieces FROM ego_circles c LEFT JOIN seen USING (circle_row_id) LEFT JOIN pieces USING (circle_row_id)
