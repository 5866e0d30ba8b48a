-- Ten PageRank rounds over the link files that hold no short line.
WITH RECURSIVE t AS (
  SELECT file, string_split_regex(regexp_replace(line, '[ \t\r\n\f\v]+$', ''), '[ \t\r\n\f\v]+') AS tok
  FROM link_lines
), readable AS (
  SELECT file FROM t GROUP BY file HAVING count(*) FILTER (WHERE len(tok) < 2) = 0
), links AS (
  SELECT DISTINCT tok[1] AS src, tok[2] AS dst FROM t WHERE file IN (SELECT file FROM readable)
), deg AS (SELECT src, count(*) AS d FROM links GROUP BY src),
r(round, id, rank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT any_value(r.round) + 1, links.dst, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / deg.d)
  FROM r JOIN links ON links.src = r.id JOIN deg ON deg.src = r.id
  WHERE r.round < 10 GROUP BY links.dst
)
SELECT id, rank FROM r WHERE round = 10
