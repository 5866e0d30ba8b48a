-- Edge lines: split on single spaces (trailing ones dropped); two signed 64-bit ids.
WITH t AS (
  SELECT line_id, file, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
  FROM edge_lines
), v AS (
  SELECT *, coalesce(
      len(tok) >= 2
      AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL,
      false) AS valid
  FROM t
)
SELECT line_id, file, line_no,
       CASE WHEN valid THEN TRY_CAST(tok[1] AS BIGINT) END AS src,
       CASE WHEN valid THEN TRY_CAST(tok[2] AS BIGINT) END AS dst,
       valid
FROM v
