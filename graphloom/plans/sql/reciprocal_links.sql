-- Pairs of different pages linking both ways.
WITH l AS (
  SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links
  WHERE dst_url IS NOT NULL AND dst_url <> '' AND src_url <> dst_url
)
SELECT l.src AS a, l.dst AS b FROM l JOIN l AS r ON l.src = r.dst AND l.dst = r.src
WHERE l.src < l.dst
