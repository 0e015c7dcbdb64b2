WITH states AS (
  SELECT id, NULL::BIGINT AS change_id, date, status, stake, returns, updated_ts AS valid_from FROM bet_ledger
  UNION ALL
  SELECT DISTINCT id, change_id, date, status, stake, returns, updated_ts FROM ledger_changes WHERE id IS NOT NULL
)
SELECT id, (row_number() OVER turn)::INTEGER AS version, change_id, date, status, stake, returns, valid_from,
       lead(valid_from) OVER turn AS valid_to
FROM states
WINDOW turn AS (PARTITION BY id ORDER BY change_id IS NOT NULL, valid_from, change_id)
