-- Link lines: trailing whitespace removed, split on whitespace runs, tokens 1 and 2.
WITH t AS (
  SELECT line_id, file, line_no,
         string_split_regex(regexp_replace(line, '[ \t\r\n\f\v]+$', ''), '[ \t\r\n\f\v]+') AS tok
  FROM link_lines
)
SELECT line_id, file, line_no,
       CASE WHEN len(tok) >= 2 THEN tok[1] END AS src,
       CASE WHEN len(tok) >= 2 THEN tok[2] END AS dst,
       len(tok) >= 2 AS valid
FROM t
