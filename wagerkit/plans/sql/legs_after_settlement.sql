WITH states AS (
  SELECT id, updated_ts, NULL::BIGINT AS change_id, date, status, returns FROM bet_ledger
  UNION ALL
  SELECT id, updated_ts, change_id, date, status, returns FROM ledger_changes WHERE id IS NOT NULL
), landed AS (
  SELECT bet_id, load_date, count(*) AS leg_count, sum(bet_portion) AS legs_stake
  FROM (SELECT DISTINCT * FROM bet_legs WHERE bet_id IS NOT NULL) GROUP BY ALL
), held AS (
  SELECT l.*, s.date, s.status, s.returns, s.updated_ts,
         row_number() OVER (PARTITION BY l.bet_id, l.load_date
                            ORDER BY s.updated_ts DESC, s.change_id DESC NULLS LAST) AS n
  FROM landed l JOIN states s ON s.id = l.bet_id
   AND s.updated_ts < (l.load_date::TIMESTAMP AT TIME ZONE 'UTC')
)
SELECT bet_id, load_date, leg_count, legs_stake::DECIMAL(28,2) AS legs_stake, date, status, returns, updated_ts
FROM held WHERE n = 1 AND status <> 'pending'
