WITH winners AS (
  SELECT id, date, status, stake, returns FROM ledger_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) = 1
), ledger AS (
  SELECT * FROM winners
  UNION ALL SELECT id, date, status, stake, returns FROM bet_ledger WHERE id NOT IN (SELECT id FROM winners)
), legs AS (
  SELECT DISTINCT * FROM bet_legs WHERE bet_id IS NOT NULL AND bet_portion IS NOT NULL
), parts AS (
  SELECT *, bet_portion::DOUBLE / sum(bet_portion) OVER (PARTITION BY bet_id)::DOUBLE AS part,
         sum(bet_portion) OVER (PARTITION BY bet_id) AS whole
  FROM legs
)
SELECT lower(replace(trim(leg_sport_name_reporting, ' '), 'İ', 'i' || chr(775))) AS sport_name,
       lower(replace(trim(leg_market_name_reporting, ' '), 'İ', 'i' || chr(775))) AS market_name,
       count(DISTINCT bet_id) AS bet_count, sum(stake::DOUBLE * part) AS total_stake,
       sum(returns::DOUBLE * part) AS total_returns,
       CASE WHEN sum(stake::DOUBLE * part) <> 0 THEN 100 * sum(returns::DOUBLE * part) / sum(stake::DOUBLE * part) END AS payout_percent
FROM parts JOIN ledger ON id = bet_id
WHERE whole <> 0 AND date IS NOT NULL AND returns IS NOT NULL AND status <> 'pending'
GROUP BY 1, 2
