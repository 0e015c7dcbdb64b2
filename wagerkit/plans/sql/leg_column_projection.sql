SELECT bet_placed_local_ts AS bet_date,
       leg_sport_name_reporting AS sport_name,
       leg_competition_name_reporting AS competition_name,
       leg_market_name_reporting AS market_name,
       bet_id, bet_portion
FROM bet_legs
