WITH winners AS (
  SELECT id, status, stake FROM ledger_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) = 1
), ledger AS (
  SELECT * FROM winners
  UNION ALL SELECT id, status, stake FROM bet_ledger WHERE id NOT IN (SELECT id FROM winners)
), bets AS (
  SELECT bet_id, min(bet_placed_local_ts) AS bet_date, max(load_date) AS last_load_date, sum(bet_portion) AS legs_stake
  FROM (SELECT DISTINCT * FROM bet_legs WHERE bet_id IS NOT NULL) GROUP BY bet_id
)
SELECT coalesce(bet_id, id) AS bet_id,
       CASE WHEN id IS NULL THEN 'not_in_ledger' WHEN bet_id IS NULL THEN 'no_legs' ELSE 'pending' END AS gap,
       bet_date, last_load_date, (CASE WHEN id IS NULL THEN legs_stake ELSE stake END)::DECIMAL(28,2) AS stake
FROM bets FULL JOIN ledger ON id = bet_id
WHERE id IS NULL OR bet_id IS NULL OR status = 'pending'
