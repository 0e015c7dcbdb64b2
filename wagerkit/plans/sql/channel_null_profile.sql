WITH
bet_legs_n AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE bet_id IS NULL) AS bet_id,
         count(*) FILTER (WHERE leg_number IS NULL) AS leg_number,
         count(*) FILTER (WHERE bet_placed_local_ts IS NULL) AS bet_placed_local_ts,
         count(*) FILTER (WHERE leg_sport_name_reporting IS NULL) AS leg_sport_name_reporting,
         count(*) FILTER (WHERE leg_competition_name_reporting IS NULL) AS leg_competition_name_reporting,
         count(*) FILTER (WHERE leg_market_name_reporting IS NULL) AS leg_market_name_reporting,
         count(*) FILTER (WHERE bet_portion IS NULL) AS bet_portion,
         count(*) FILTER (WHERE load_date IS NULL) AS load_date
  FROM bet_legs
)
,
gameplay_legs_n AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE bet_id IS NULL) AS bet_id,
         count(*) FILTER (WHERE leg_number IS NULL) AS leg_number,
         count(*) FILTER (WHERE bet_placed_local_ts IS NULL) AS bet_placed_local_ts,
         count(*) FILTER (WHERE leg_sport_name_reporting IS NULL) AS leg_sport_name_reporting,
         count(*) FILTER (WHERE leg_competition_name_reporting IS NULL) AS leg_competition_name_reporting,
         count(*) FILTER (WHERE leg_market_name_reporting IS NULL) AS leg_market_name_reporting,
         count(*) FILTER (WHERE bet_portion IS NULL) AS bet_portion,
         count(*) FILTER (WHERE load_date IS NULL) AS load_date
  FROM gameplay_legs
)
,
can_bet_legs_n AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE bet_id IS NULL) AS bet_id,
         count(*) FILTER (WHERE leg_number IS NULL) AS leg_number,
         count(*) FILTER (WHERE bet_placed_local_ts IS NULL) AS bet_placed_local_ts,
         count(*) FILTER (WHERE leg_sport_name_reporting IS NULL) AS leg_sport_name_reporting,
         count(*) FILTER (WHERE leg_competition_name_reporting IS NULL) AS leg_competition_name_reporting,
         count(*) FILTER (WHERE leg_market_name_reporting IS NULL) AS leg_market_name_reporting,
         count(*) FILTER (WHERE bet_portion IS NULL) AS bet_portion,
         count(*) FILTER (WHERE load_date IS NULL) AS load_date
  FROM can_bet_legs
)
, l AS (
  SELECT 'bet_legs' AS table_name, 'bet_id' AS column_name, bet_id AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'bet_legs' AS table_name, 'leg_number' AS column_name, leg_number AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'bet_legs' AS table_name, 'bet_placed_local_ts' AS column_name, bet_placed_local_ts AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'bet_legs' AS table_name, 'leg_sport_name_reporting' AS column_name, leg_sport_name_reporting AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'bet_legs' AS table_name, 'leg_competition_name_reporting' AS column_name, leg_competition_name_reporting AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'bet_legs' AS table_name, 'leg_market_name_reporting' AS column_name, leg_market_name_reporting AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'bet_legs' AS table_name, 'bet_portion' AS column_name, bet_portion AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'bet_legs' AS table_name, 'load_date' AS column_name, load_date AS null_count, total_rows FROM bet_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'bet_id' AS column_name, bet_id AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'leg_number' AS column_name, leg_number AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'bet_placed_local_ts' AS column_name, bet_placed_local_ts AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'leg_sport_name_reporting' AS column_name, leg_sport_name_reporting AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'leg_competition_name_reporting' AS column_name, leg_competition_name_reporting AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'leg_market_name_reporting' AS column_name, leg_market_name_reporting AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'bet_portion' AS column_name, bet_portion AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'gameplay_legs' AS table_name, 'load_date' AS column_name, load_date AS null_count, total_rows FROM gameplay_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'bet_id' AS column_name, bet_id AS null_count, total_rows FROM can_bet_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'leg_number' AS column_name, leg_number AS null_count, total_rows FROM can_bet_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'bet_placed_local_ts' AS column_name, bet_placed_local_ts AS null_count, total_rows FROM can_bet_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'leg_sport_name_reporting' AS column_name, leg_sport_name_reporting AS null_count, total_rows FROM can_bet_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'leg_competition_name_reporting' AS column_name, leg_competition_name_reporting AS null_count, total_rows FROM can_bet_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'leg_market_name_reporting' AS column_name, leg_market_name_reporting AS null_count, total_rows FROM can_bet_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'bet_portion' AS column_name, bet_portion AS null_count, total_rows FROM can_bet_legs_n
  UNION ALL
  SELECT 'can_bet_legs' AS table_name, 'load_date' AS column_name, load_date AS null_count, total_rows FROM can_bet_legs_n
)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count, CAST(total_rows AS BIGINT) AS total_rows,
       COALESCE(CAST(null_count AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(total_rows AS DOUBLE), 0), 0.0) AS null_percent
FROM l
