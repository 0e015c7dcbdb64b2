SELECT CAST(date_diff('day', CAST(bet_placed_local_ts AS DATE), load_date) AS INTEGER) AS lag_days,
       count(*) AS leg_count,
       count(DISTINCT bet_id) AS bet_count
FROM bet_legs
GROUP BY ALL
