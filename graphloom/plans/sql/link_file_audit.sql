-- Per link file: lines, short lines, leading-space lines, extra tokens, distinct links.
WITH t AS (
  SELECT file, line,
         string_split_regex(regexp_replace(line, '[ \t\r\n\f\v]+$', ''), '[ \t\r\n\f\v]+') AS tok
  FROM link_lines
), links AS (
  SELECT file, count(*)::BIGINT AS n_links FROM (
    SELECT DISTINCT file, tok[1] AS s, tok[2] AS d FROM t WHERE len(tok) >= 2
  ) GROUP BY file
)
SELECT t.file, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE len(tok) < 2)::BIGINT AS n_short,
       count(*) FILTER (WHERE regexp_matches(line, '^[ \t\r\n\f\v]'))::BIGINT AS n_leading,
       count(*) FILTER (WHERE len(tok) > 2)::BIGINT AS n_extra,
       coalesce(any_value(links.n_links), 0)::BIGINT AS n_links,
       count(*) FILTER (WHERE len(tok) < 2) = 0 AS readable
FROM t LEFT JOIN links USING (file) GROUP BY t.file
