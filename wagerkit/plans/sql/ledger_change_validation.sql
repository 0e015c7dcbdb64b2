SELECT *,
       CASE WHEN id IS NULL THEN 'missing_id' ELSE 'missing_returns' END AS reason
FROM ledger_changes
WHERE id IS NULL OR returns IS NULL
