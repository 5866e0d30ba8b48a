-- Initial rank 1.0 split over each source's distinct targets.
WITH links AS (
  SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links
  WHERE dst_url IS NOT NULL AND dst_url <> ''
), deg AS (SELECT src, count(*) AS d FROM links GROUP BY src)
SELECT links.src, links.dst, 1.0::DOUBLE / deg.d AS contrib
FROM links JOIN deg USING (src)
