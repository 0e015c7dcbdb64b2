SELECT CAST(isodow(bet_placed_local_ts) AS INTEGER) AS weekday,
       CAST(hour(bet_placed_local_ts) AS INTEGER) AS hour,
       count(*) AS leg_count,
       count(DISTINCT bet_id) AS bet_count,
       CAST(sum(bet_portion) AS DECIMAL(28,2)) AS total_stake
FROM bet_legs
WHERE bet_placed_local_ts IS NOT NULL
GROUP BY ALL
