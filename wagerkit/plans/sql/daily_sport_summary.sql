WITH g AS (
  SELECT CAST(bet_placed_local_ts AS DATE) AS bet_day,
         lower(replace(trim(leg_sport_name_reporting, ' '), 'İ', 'i' || chr(775))) AS sport_name_clean,
         count(DISTINCT bet_id) AS bet_count,
         count(*) AS leg_count,
         CAST(sum(bet_portion) AS DECIMAL(28,2)) AS total_stake
  FROM bet_legs
  WHERE bet_placed_local_ts IS NOT NULL
  GROUP BY ALL
)
SELECT bet_day, sport_name_clean,
       CASE
         WHEN contains(sport_name_clean, 'football') OR contains(sport_name_clean, 'soccer') THEN 'Football'
         WHEN contains(sport_name_clean, 'basketball') OR contains(sport_name_clean, 'nba') THEN 'Basketball'
         WHEN contains(sport_name_clean, 'baseball') OR contains(sport_name_clean, 'mlb') THEN 'Baseball'
         WHEN contains(sport_name_clean, 'hockey') OR contains(sport_name_clean, 'nhl') THEN 'Hockey'
         WHEN contains(sport_name_clean, 'tennis') THEN 'Tennis'
         ELSE 'Other'
       END AS sport_category,
       bet_count, leg_count, total_stake
FROM g
