WITH n AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE bet_id IS NULL) AS c1,
         count(*) FILTER (WHERE leg_number IS NULL) AS c2,
         count(*) FILTER (WHERE bet_placed_local_ts IS NULL) AS c3,
         count(*) FILTER (WHERE leg_sport_name_reporting IS NULL) AS c4,
         count(*) FILTER (WHERE leg_competition_name_reporting IS NULL) AS c5,
         count(*) FILTER (WHERE leg_market_name_reporting IS NULL) AS c6,
         count(*) FILTER (WHERE bet_portion IS NULL) AS c7,
         count(*) FILTER (WHERE load_date IS NULL) AS c8
  FROM bet_legs
), l AS (
  SELECT 1 AS ordinal, 'bet_id' AS column_name, c1 AS null_count, total_rows FROM n UNION ALL
  SELECT 2, 'leg_number', c2, total_rows FROM n UNION ALL
  SELECT 3, 'bet_placed_local_ts', c3, total_rows FROM n UNION ALL
  SELECT 4, 'leg_sport_name_reporting', c4, total_rows FROM n UNION ALL
  SELECT 5, 'leg_competition_name_reporting', c5, total_rows FROM n UNION ALL
  SELECT 6, 'leg_market_name_reporting', c6, total_rows FROM n UNION ALL
  SELECT 7, 'bet_portion', c7, total_rows FROM n UNION ALL
  SELECT 8, 'load_date', c8, total_rows FROM n
)
SELECT CAST(row_number() OVER (ORDER BY null_count DESC, ordinal ASC) AS INTEGER) AS position,
       column_name, CAST(null_count AS BIGINT) AS null_count,
       COALESCE(CAST(null_count AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(total_rows AS DOUBLE), 0), 0.0) AS null_percent
FROM l
WHERE null_count > 0
