-- Periods of friendship: islands of equal state in each pair's events.
WITH ranked AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, event_time, action = 'add' AS friends,
         row_number() OVER (PARTITION BY least(src, dst), greatest(src, dst), event_time ORDER BY event_id DESC) AS rn
  FROM friend_edges
), ev AS (
  SELECT a, b, event_time, friends,
         count(*) FILTER (NOT friends) OVER (PARTITION BY a, b ORDER BY event_time) AS removals
  FROM ranked WHERE rn = 1
), starts AS (
  SELECT a, b, removals, min(event_time) AS valid_from FROM ev WHERE friends GROUP BY a, b, removals
)
SELECT a, b, valid_from,
       (SELECT min(event_time) FROM ev WHERE ev.a = starts.a AND ev.b = starts.b AND NOT ev.friends
          AND ev.event_time > starts.valid_from) AS valid_to
FROM starts
