-- Per crawl: distinct usable links, links not in the previous crawl (the nearest
-- smaller crawl id with usable links), and previous links now gone.
WITH p AS (
  SELECT DISTINCT crawl_id, src_url, dst_url FROM crawl_links
  WHERE dst_url IS NOT NULL AND dst_url <> ''
), c AS (
  SELECT crawl_id, lag(crawl_id) OVER (ORDER BY crawl_id) AS prev_crawl
  FROM (SELECT DISTINCT crawl_id FROM p)
)
SELECT c.crawl_id,
       (SELECT count(*) FROM p WHERE p.crawl_id = c.crawl_id)::BIGINT AS n_links,
       (SELECT count(*) FROM p WHERE p.crawl_id = c.crawl_id AND NOT EXISTS (
          SELECT 1 FROM p q WHERE q.crawl_id = c.prev_crawl AND q.src_url = p.src_url AND q.dst_url = p.dst_url))::BIGINT AS n_new,
       (SELECT count(*) FROM p WHERE p.crawl_id = c.prev_crawl AND NOT EXISTS (
          SELECT 1 FROM p q WHERE q.crawl_id = c.crawl_id AND q.src_url = p.src_url AND q.dst_url = p.dst_url))::BIGINT AS n_gone
FROM c
