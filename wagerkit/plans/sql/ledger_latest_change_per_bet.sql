WITH c AS (SELECT DISTINCT * FROM ledger_changes WHERE id IS NOT NULL),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS change_count
  FROM c
)
SELECT change_id, id, date, status, stake, returns, updated_ts, change_count
FROM r WHERE rn = 1
