WITH placed AS (
  SELECT bet_id AS id, min(bet_placed_local_ts) AS placed
  FROM bet_legs WHERE bet_id IS NOT NULL GROUP BY bet_id
  HAVING min(bet_placed_local_ts) IS NOT NULL
)
SELECT l.status, CAST(date_diff('day', CAST(p.placed AS DATE), l.date) AS INTEGER) AS lag_days,
       count(*) AS bet_count, CAST(sum(l.stake) AS DECIMAL(28,2)) AS total_stake
FROM bet_ledger l JOIN placed p ON l.id = p.id
WHERE l.date IS NOT NULL
GROUP BY ALL
