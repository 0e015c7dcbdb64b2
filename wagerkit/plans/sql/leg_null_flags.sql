SELECT bet_id, leg_number, load_date,
       CAST(bet_id IS NULL AS INTEGER) AS bet_id_null,
       CAST(bet_placed_local_ts IS NULL AS INTEGER) AS bet_placed_local_ts_null,
       CAST(leg_sport_name_reporting IS NULL AS INTEGER) AS leg_sport_name_reporting_null,
       CAST(leg_competition_name_reporting IS NULL AS INTEGER) AS leg_competition_name_reporting_null,
       CAST(leg_market_name_reporting IS NULL AS INTEGER) AS leg_market_name_reporting_null,
       CAST(bet_portion IS NULL AS INTEGER) AS bet_portion_null
FROM bet_legs
