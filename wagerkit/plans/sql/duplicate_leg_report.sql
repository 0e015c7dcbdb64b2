SELECT 'bet_legs' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS rows_with_copies
FROM (SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting, leg_market_name_reporting, bet_portion, load_date, count(*) AS n FROM bet_legs GROUP BY ALL)
UNION ALL
SELECT 'gameplay_legs' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS rows_with_copies
FROM (SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting, leg_market_name_reporting, bet_portion, load_date, count(*) AS n FROM gameplay_legs GROUP BY ALL)
UNION ALL
SELECT 'can_bet_legs' AS table_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS rows_with_copies
FROM (SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting, leg_market_name_reporting, bet_portion, load_date, count(*) AS n FROM can_bet_legs GROUP BY ALL)
