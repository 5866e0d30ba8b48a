-- Newest run's label per vertex.
WITH s AS (SELECT DISTINCT vertex_id, label, run_id, computed_at FROM label_snapshots)
SELECT vertex_id, arg_max(label, run_id) AS label, max(run_id) AS run_id, arg_max(computed_at, run_id) AS computed_at FROM s GROUP BY vertex_id
