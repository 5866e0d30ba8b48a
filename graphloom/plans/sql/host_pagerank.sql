-- Ten PageRank rounds over distinct links between lower-cased hosts.
WITH RECURSIVE hosts AS (
  SELECT
    CASE WHEN strpos(src_url, '://') > 0
      THEN lower(regexp_extract(substr(src_url, strpos(src_url, '://') + 3), '^[^/?#]*')) END AS src,
    CASE WHEN strpos(dst_url, '://') > 0
      THEN lower(regexp_extract(substr(dst_url, strpos(dst_url, '://') + 3), '^[^/?#]*')) END AS dst
  FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''
), links AS (
  SELECT DISTINCT src, dst FROM hosts
  WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''
), deg AS (SELECT src, count(*) AS d FROM links GROUP BY src),
r(round, id, rank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT any_value(r.round) + 1, links.dst, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / deg.d)
  FROM r JOIN links ON links.src = r.id JOIN deg ON deg.src = r.id
  WHERE r.round < 10 GROUP BY links.dst
)
SELECT id AS host, rank FROM r WHERE round = 10
