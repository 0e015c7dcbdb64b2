WITH legs AS (
  SELECT 'online' AS channel, bet_id, bet_placed_local_ts, bet_portion FROM bet_legs
  UNION ALL SELECT 'retail', bet_id, bet_placed_local_ts, bet_portion FROM gameplay_legs
  UNION ALL SELECT 'canada', bet_id, bet_placed_local_ts, bet_portion FROM can_bet_legs
)
SELECT channel, CAST(bet_placed_local_ts AS DATE) AS bet_day,
       count(*) AS leg_count,
       count(DISTINCT bet_id) AS bet_count,
       CAST(sum(bet_portion) AS DECIMAL(28,2)) AS total_stake
FROM legs
WHERE bet_placed_local_ts IS NOT NULL
GROUP BY ALL
