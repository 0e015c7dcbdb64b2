WITH turns AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM turns
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count, sum(value) AS total_value
FROM numbered GROUP BY user_id, number
