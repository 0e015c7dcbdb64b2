SELECT * FROM ledger_changes WHERE date > DATE '2024-06-08'
