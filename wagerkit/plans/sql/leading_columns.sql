SELECT change_id, id, date, status FROM ledger_changes
