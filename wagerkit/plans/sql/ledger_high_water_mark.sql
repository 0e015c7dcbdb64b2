SELECT max(date) AS mark FROM bet_ledger
