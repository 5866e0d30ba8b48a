-- Ten PageRank rounds over distinct usable links; unreached pages have no row.
WITH RECURSIVE links AS (
  SELECT DISTINCT src_url AS src, dst_url AS dst FROM crawl_links
  WHERE dst_url IS NOT NULL AND dst_url <> ''
), deg AS (SELECT src, count(*) AS d FROM links GROUP BY src),
r(round, id, rank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT any_value(r.round) + 1, links.dst, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / deg.d)
  FROM r JOIN links ON links.src = r.id JOIN deg ON deg.src = r.id
  WHERE r.round < 10 GROUP BY links.dst
)
SELECT id, rank FROM r WHERE round = 10
