WITH legs AS (
SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting,
       leg_market_name_reporting, bet_portion, load_date FROM bet_legs
UNION ALL
SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting,
       leg_market_name_reporting, bet_portion, load_date FROM gameplay_legs
UNION ALL
SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting,
       leg_market_name_reporting, bet_portion, load_date FROM can_bet_legs
), g AS (
  SELECT bet_placed_local_ts AS bet_date,
         leg_sport_name_reporting AS sport_name,
         leg_competition_name_reporting AS competition_name,
         leg_market_name_reporting AS market_name,
         count(DISTINCT bet_id) AS bet_count,
         CAST(sum(bet_portion) AS DECIMAL(28,2)) AS total_stake
  FROM legs
  WHERE bet_placed_local_ts >= TIMESTAMP '2024-05-31 00:00:00'
  GROUP BY ALL
)
SELECT *,
       lower(replace(trim(sport_name, ' '), 'İ', 'i' || chr(775))) AS sport_name_clean,
       lower(replace(trim(competition_name, ' '), 'İ', 'i' || chr(775))) AS competition_name_clean,
       lower(replace(trim(market_name, ' '), 'İ', 'i' || chr(775))) AS market_name_clean,
       CASE WHEN bet_count = 0 THEN NULL ELSE CAST(total_stake AS DOUBLE) / CAST(bet_count AS DOUBLE) END AS avg_stake,
       CASE
         WHEN contains(lower(sport_name), 'football') OR contains(lower(sport_name), 'soccer') THEN 'Football'
         WHEN contains(lower(sport_name), 'basketball') OR contains(lower(sport_name), 'nba') THEN 'Basketball'
         WHEN contains(lower(sport_name), 'baseball') OR contains(lower(sport_name), 'mlb') THEN 'Baseball'
         WHEN contains(lower(sport_name), 'hockey') OR contains(lower(sport_name), 'nhl') THEN 'Hockey'
         WHEN contains(lower(sport_name), 'tennis') THEN 'Tennis'
         ELSE 'Other'
       END AS sport_category
FROM g
