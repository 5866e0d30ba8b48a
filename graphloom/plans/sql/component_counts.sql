-- Distinct labels in runs 1 and 2.
WITH x AS (SELECT 1)
SELECT (SELECT count(DISTINCT label) FROM label_snapshots WHERE run_id = 1)::BIGINT AS n_a, (SELECT count(DISTINCT label) FROM label_snapshots WHERE run_id = 2)::BIGINT AS n_b
