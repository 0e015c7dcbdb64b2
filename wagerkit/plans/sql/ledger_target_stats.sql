SELECT count(*) AS row_count, min(date) AS min_date, max(date) AS max_date FROM bet_ledger
