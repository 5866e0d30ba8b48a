-- Each source's distinct targets, ascending.
SELECT src_url AS src, list_sort(list(DISTINCT dst_url)) AS neighbors
FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''
GROUP BY src_url
