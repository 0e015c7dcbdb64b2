SELECT *,
       lower(replace(trim(leg_sport_name_reporting, ' '), 'İ', 'i' || chr(775))) AS sport_name_clean,
       lower(replace(trim(leg_competition_name_reporting, ' '), 'İ', 'i' || chr(775))) AS competition_name_clean,
       lower(replace(trim(leg_market_name_reporting, ' '), 'İ', 'i' || chr(775))) AS market_name_clean
FROM bet_legs
