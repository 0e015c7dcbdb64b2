SELECT * FROM bet_legs WHERE bet_placed_local_ts >= TIMESTAMP '2024-05-31 00:00:00'
