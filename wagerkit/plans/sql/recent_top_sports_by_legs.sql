WITH t AS (
  SELECT leg_sport_name_reporting AS sport_name,
         count(*) AS bet_count,
         CAST(sum(bet_portion) AS DECIMAL(28,2)) AS total_stake,
         CASE WHEN count(bet_portion) = 0 THEN NULL
              ELSE CAST(sum(bet_portion) AS DOUBLE) / CAST(count(bet_portion) AS DOUBLE) END AS avg_stake
  FROM bet_legs
  WHERE bet_placed_local_ts >= TIMESTAMP '2024-06-23 00:00:00'
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY bet_count DESC, sport_name ASC NULLS LAST) AS INTEGER) AS rank,
       sport_name, bet_count, total_stake, avg_stake
FROM t
ORDER BY bet_count DESC, sport_name ASC NULLS LAST
LIMIT 10
