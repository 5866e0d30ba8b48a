-- Clean link table: one row per distinct usable (src_url, dst_url).
SELECT src_url, dst_url, count(DISTINCT link_id)::BIGINT AS n_seen,
       min(crawl_id) AS first_crawl, max(crawl_id) AS last_crawl, min(fetched_at) AS first_fetched
FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''
GROUP BY src_url, dst_url
