-- Ten PageRank rounds within each crawl.
WITH RECURSIVE links AS (
  SELECT DISTINCT crawl_id, src_url AS src, dst_url AS dst FROM crawl_links
  WHERE dst_url IS NOT NULL AND dst_url <> ''
), deg AS (SELECT crawl_id, src, count(*) AS d FROM links GROUP BY crawl_id, src),
r(round, crawl_id, id, rank) AS (
  SELECT 0, crawl_id, src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT any_value(r.round) + 1, r.crawl_id, links.dst,
         0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / deg.d)
  FROM r JOIN links ON links.crawl_id = r.crawl_id AND links.src = r.id
         JOIN deg ON deg.crawl_id = r.crawl_id AND deg.src = r.id
  WHERE r.round < 10 GROUP BY r.crawl_id, links.dst
)
SELECT crawl_id, id, rank FROM r WHERE round = 10
