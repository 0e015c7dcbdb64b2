WITH winners AS (
  SELECT id, date, status, stake, returns, updated_ts FROM ledger_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) = 1
), versions AS (
  SELECT *, 1 AS b, 0 AS a FROM bet_ledger
  UNION ALL SELECT *, 0, 1 FROM winners
  UNION ALL SELECT *, 0, 1 FROM bet_ledger WHERE id NOT IN (SELECT id FROM winners)
)
SELECT id, date, status, stake, returns, updated_ts, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after
FROM versions GROUP BY ALL HAVING sum(b) <> sum(a)
