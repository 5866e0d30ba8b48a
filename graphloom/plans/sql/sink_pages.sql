-- Targets that never appear as a source, with their distinct linking pages.
SELECT dst_url AS id, count(DISTINCT src_url)::BIGINT AS in_sources FROM crawl_links
WHERE dst_url IS NOT NULL AND dst_url <> ''
  AND dst_url NOT IN (SELECT src_url FROM crawl_links)
GROUP BY dst_url
