-- Rank 1.0 for every page with a usable out-link.
SELECT DISTINCT src_url AS id, 1.0::DOUBLE AS rank
FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''
