-- In-link counts per usable target over distinct link ids.
SELECT dst_url AS id, count(DISTINCT link_id)::BIGINT AS n_links,
       count(DISTINCT src_url)::BIGINT AS n_sources
FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> '' GROUP BY dst_url
