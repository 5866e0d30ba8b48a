-- Add events per UTC hour: on time within six hours after the hour ends, else dropped.
WITH e AS (SELECT DISTINCT event_id, event_time, ingest_time FROM friend_edges WHERE action = 'add'),
h AS (SELECT date_trunc('hour', event_time) AS window_start, ingest_time <= date_trunc('hour', event_time) + INTERVAL 7 HOUR AS on_time FROM e)
SELECT window_start, count(*) FILTER (WHERE on_time)::BIGINT AS n_adds, count(*) FILTER (WHERE NOT on_time)::BIGINT AS n_dropped FROM h GROUP BY window_start
