-- Good edge lines with the constant payload 123123.
WITH t AS (
  SELECT line_id, file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
  FROM edge_lines
), good AS (
  SELECT file, TRY_CAST(tok[1] AS BIGINT) AS src, TRY_CAST(tok[2] AS BIGINT) AS dst FROM t
  WHERE len(tok) >= 2
    AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL
)
SELECT src, dst, 123123 AS attr FROM good
