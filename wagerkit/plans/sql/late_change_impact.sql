WITH c AS (
  SELECT DISTINCT *, coalesce(CAST(updated_ts AT TIME ZONE 'UTC' AS DATE) > date, false) AS late
  FROM ledger_changes WHERE id IS NOT NULL
),
last_any AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) = 1),
last_due AS (SELECT * FROM c WHERE NOT late QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) = 1),
led_after AS (
  SELECT date, status, stake, returns FROM last_any
  UNION ALL SELECT date, status, stake, returns FROM bet_ledger WHERE id NOT IN (SELECT id FROM last_any)
),
led_before AS (
  SELECT date, status, stake, returns FROM last_due
  UNION ALL SELECT date, status, stake, returns FROM bet_ledger WHERE id NOT IN (SELECT id FROM last_due)
),
a AS (SELECT date, status, count(*) AS bets, sum(stake) AS stake, sum(returns) AS returns FROM led_after GROUP BY ALL),
b AS (SELECT date, status, count(*) AS bets, sum(stake) AS stake, sum(returns) AS returns FROM led_before GROUP BY ALL),
l AS (SELECT date, status, count(DISTINCT change_id) AS n FROM c WHERE late GROUP BY ALL),
k AS (SELECT date, status FROM a UNION SELECT date, status FROM b UNION SELECT date, status FROM l)
SELECT k.date, k.status, coalesce(l.n, 0) AS late_changes,
       coalesce(b.bets, 0) AS bets_before, coalesce(a.bets, 0) AS bets_after,
       CAST(b.stake AS DECIMAL(28,2)) AS stake_before, CAST(a.stake AS DECIMAL(28,2)) AS stake_after,
       CAST(b.returns AS DECIMAL(28,2)) AS returns_before, CAST(a.returns AS DECIMAL(28,2)) AS returns_after
FROM k
LEFT JOIN a ON a.date IS NOT DISTINCT FROM k.date AND a.status IS NOT DISTINCT FROM k.status
LEFT JOIN b ON b.date IS NOT DISTINCT FROM k.date AND b.status IS NOT DISTINCT FROM k.status
LEFT JOIN l ON l.date IS NOT DISTINCT FROM k.date AND l.status IS NOT DISTINCT FROM k.status
WHERE coalesce(l.n, 0) > 0 OR coalesce(a.bets, 0) <> coalesce(b.bets, 0)
   OR a.stake IS DISTINCT FROM b.stake OR a.returns IS DISTINCT FROM b.returns
