WITH legs AS (SELECT DISTINCT * FROM bet_legs WHERE bet_id IS NOT NULL),
open_legs AS (
  SELECT * FROM legs WHERE bet_id IN (SELECT id FROM bet_ledger WHERE status = 'pending')
)
SELECT leg_competition_name_reporting AS competition_name,
       count(DISTINCT bet_id) AS pending_bets,
       CAST(sum(bet_portion) AS DECIMAL(28,2)) AS open_stake,
       CASE WHEN count(DISTINCT bet_id) = 0 THEN NULL
            ELSE CAST(CAST(sum(bet_portion) AS DECIMAL(28,2)) AS DOUBLE) / CAST(count(DISTINCT bet_id) AS DOUBLE) END AS avg_open_stake
FROM open_legs
GROUP BY ALL
