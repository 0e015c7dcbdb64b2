SELECT count(*) AS row_count FROM bet_legs
