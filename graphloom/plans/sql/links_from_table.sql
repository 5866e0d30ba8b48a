-- Directed (src, dst) of every crawl row with both ends present, repeats kept.
SELECT src_url AS src, dst_url AS dst FROM crawl_links
WHERE src_url IS NOT NULL AND dst_url IS NOT NULL
