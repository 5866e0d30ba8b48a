-- The 100 pages linked from the most distinct pages.
WITH d AS (
  SELECT dst_url AS id, count(DISTINCT src_url)::BIGINT AS in_degree FROM crawl_links
  WHERE dst_url IS NOT NULL AND dst_url <> '' GROUP BY dst_url
)
SELECT (row_number() OVER (ORDER BY in_degree DESC, id))::INTEGER AS position, id, in_degree
FROM d ORDER BY in_degree DESC, id LIMIT 100
