SELECT strftime(min(bet_placed_local_ts), '%Y-%m-%d %H:%M:%S') AS min_date,
       strftime(max(bet_placed_local_ts), '%Y-%m-%d %H:%M:%S') AS max_date
FROM bet_legs
