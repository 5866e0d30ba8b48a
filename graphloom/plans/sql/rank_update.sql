-- One damped round from rank 1.0 per source.
WITH links AS (
  SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links
  WHERE dst_url IS NOT NULL AND dst_url <> ''
), deg AS (SELECT src, count(*) AS d FROM links GROUP BY src)
SELECT links.dst AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(1.0::DOUBLE / deg.d) AS rank
FROM links JOIN deg USING (src) GROUP BY links.dst
