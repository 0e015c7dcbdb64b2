WITH legs AS (
  SELECT 'online' AS channel, leg_sport_name_reporting, bet_placed_local_ts, bet_portion FROM bet_legs
  UNION ALL SELECT 'retail', leg_sport_name_reporting, bet_placed_local_ts, bet_portion FROM gameplay_legs
  UNION ALL SELECT 'canada', leg_sport_name_reporting, bet_placed_local_ts, bet_portion FROM can_bet_legs
), g AS (
  SELECT lower(replace(trim(leg_sport_name_reporting, ' '), 'İ', 'i' || chr(775))) AS sport_name_clean,
         CAST(date_trunc('week', bet_placed_local_ts) AS DATE) AS week_start,
         channel,
         count(*) AS leg_count,
         CAST(sum(bet_portion) AS DECIMAL(28,2)) AS total_stake
  FROM legs
  WHERE bet_placed_local_ts IS NOT NULL
  GROUP BY ALL
)
SELECT *,
       COALESCE(CAST(leg_count AS DOUBLE) * 100.0::DOUBLE
                / NULLIF(CAST(sum(leg_count) OVER (PARTITION BY sport_name_clean, week_start) AS DOUBLE), 0), 0.0)
         AS leg_share_percent
FROM g
