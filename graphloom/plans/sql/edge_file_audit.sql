-- Per edge file: bad lines, distinct pairs, self-pairs and pairs listed one way only.
WITH t AS (
  SELECT file, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM edge_lines
), v AS (
  SELECT file, tok, coalesce(
      len(tok) >= 2
      AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL,
      false) AS valid
  FROM t
), d AS (
  SELECT DISTINCT file, TRY_CAST(tok[1] AS BIGINT) AS s, TRY_CAST(tok[2] AS BIGINT) AS e FROM v WHERE valid
), p AS (
  SELECT file, least(s, e) AS a, greatest(s, e) AS b, count(*) AS dirs FROM d GROUP BY 1, 2, 3
), per_pair AS (
  SELECT file, count(*)::BIGINT AS n_pairs, count(*) FILTER (WHERE a = b)::BIGINT AS n_self,
         count(*) FILTER (WHERE a <> b AND dirs = 1)::BIGINT AS n_one_way
  FROM p GROUP BY file
), per_line AS (
  SELECT file, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE NOT valid)::BIGINT AS n_bad
  FROM v GROUP BY file
)
SELECT file, n_lines, n_bad, coalesce(n_pairs, 0)::BIGINT AS n_pairs, coalesce(n_self, 0)::BIGINT AS n_self,
       coalesce(n_one_way, 0)::BIGINT AS n_one_way, n_bad = 0 AS readable
FROM per_line LEFT JOIN per_pair USING (file)
