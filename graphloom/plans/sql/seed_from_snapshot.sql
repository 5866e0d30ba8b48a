-- Accounts seeded from run 2, else their own id.
WITH run2 AS (SELECT vertex_id AS id, min(label) AS label FROM label_snapshots WHERE run_id = 2 GROUP BY vertex_id)
SELECT account_id AS id, coalesce(run2.label, account_id) AS label FROM accounts LEFT JOIN run2 ON run2.id = account_id
