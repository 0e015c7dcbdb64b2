WITH legs AS (
  SELECT 1 AS feed, * FROM bet_legs
  UNION ALL BY NAME SELECT 2 AS feed, * FROM gameplay_legs
  UNION ALL BY NAME SELECT 3 AS feed, * FROM can_bet_legs
),
rows AS (SELECT DISTINCT * EXCLUDE (feed) FROM legs WHERE bet_id IS NOT NULL),
feeds AS (SELECT bet_id, min(feed) AS feed FROM legs GROUP BY bet_id)
SELECT r.bet_id,
       CASE any_value(f.feed) WHEN 1 THEN 'online' WHEN 2 THEN 'retail' ELSE 'canada' END AS channel,
       min(bet_placed_local_ts) AS bet_date,
       count(DISTINCT leg_number) AS leg_count,
       sum(bet_portion) AS total_stake,
       max(load_date) AS last_load_date
FROM rows r JOIN feeds f ON r.bet_id = f.bet_id
GROUP BY r.bet_id
