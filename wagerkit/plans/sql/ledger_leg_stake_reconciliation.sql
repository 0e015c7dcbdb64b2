WITH legs AS (SELECT DISTINCT * FROM bet_legs WHERE bet_id IS NOT NULL),
per_bet AS (
  SELECT bet_id AS id,
         CAST(sum(bet_portion) AS DECIMAL(28,2)) AS legs_stake,
         count(DISTINCT leg_number) AS leg_count
  FROM legs GROUP BY bet_id
)
SELECT l.id, l.stake AS ledger_stake, p.legs_stake, coalesce(p.leg_count, 0) AS leg_count
FROM bet_ledger l LEFT JOIN per_bet p ON l.id = p.id
WHERE p.legs_stake IS NULL OR p.legs_stake <> l.stake
