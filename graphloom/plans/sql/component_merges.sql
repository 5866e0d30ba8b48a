-- Run 2 labels whose shared vertices carried several run 1 labels.
WITH r1 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 1 GROUP BY 1),
r2 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 2 GROUP BY 1)
SELECT r2.label AS label_b, count(DISTINCT r1.label)::BIGINT AS n_labels_a, count(*)::BIGINT AS n_vertices, list_sort(list(DISTINCT r1.label)) AS labels_a FROM r1 JOIN r2 ON r1.id = r2.id GROUP BY r2.label HAVING count(DISTINCT r1.label) >= 2
