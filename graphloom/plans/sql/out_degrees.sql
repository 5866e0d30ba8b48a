-- Distinct targets per source.
SELECT src_url AS id, count(DISTINCT dst_url)::BIGINT AS out_degree
FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''
GROUP BY src_url
