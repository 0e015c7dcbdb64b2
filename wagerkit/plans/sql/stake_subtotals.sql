WITH named AS (
  SELECT lower(replace(trim(leg_sport_name_reporting, ' '), 'İ', 'i̇')) AS sport_name,
         lower(replace(trim(leg_competition_name_reporting, ' '), 'İ', 'i̇')) AS competition_name,
         lower(replace(trim(leg_market_name_reporting, ' '), 'İ', 'i̇')) AS market_name, bet_id, bet_portion
  FROM bet_legs
)
SELECT grouping(sport_name) = 0 AS by_sport, grouping(competition_name) = 0 AS by_competition,
       grouping(market_name) = 0 AS by_market, sport_name, competition_name, market_name,
       count(*) AS leg_count, count(DISTINCT bet_id) AS bet_count, sum(bet_portion)::DECIMAL(28,2) AS total_stake
FROM named GROUP BY CUBE (sport_name, competition_name, market_name)
