WITH c AS (SELECT DISTINCT * FROM ledger_changes WHERE id IS NOT NULL),
m AS (
  SELECT c.*, lag(c.status) OVER w AS previous, row_number() OVER w AS turn
  FROM c WINDOW w AS (PARTITION BY id ORDER BY updated_ts, change_id)
)
SELECT CASE WHEN m.turn = 1 THEN l.status ELSE m.previous END AS old_status, m.status AS new_status,
       count(*) AS change_count, count(DISTINCT m.id) AS bet_count,
       CAST(sum(m.stake) AS DECIMAL(28,2)) AS total_stake, CAST(sum(m.returns) AS DECIMAL(28,2)) AS total_returns
FROM m LEFT JOIN bet_ledger l ON l.id = m.id
GROUP BY ALL
