SELECT min(bet_placed_local_ts) AS min_date, max(bet_placed_local_ts) AS max_date FROM bet_legs
