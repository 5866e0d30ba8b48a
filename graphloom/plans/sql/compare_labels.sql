-- Runs 1 and 2 lined up by vertex.
WITH r1 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 1 GROUP BY 1),
r2 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 2 GROUP BY 1)
SELECT r1.id, r1.label AS label_a, r2.label AS label_b, r1.label = r2.label AS same FROM r1 JOIN r2 ON r1.id = r2.id
