WITH pairs AS (
  SELECT DISTINCT leg_sport_name_reporting AS sport_name,
  CASE
  WHEN contains(lower(leg_sport_name_reporting), 'football') OR contains(lower(leg_sport_name_reporting), 'soccer') THEN 'Football'
  WHEN contains(lower(leg_sport_name_reporting), 'basketball') OR contains(lower(leg_sport_name_reporting), 'nba') THEN 'Basketball'
  WHEN contains(lower(leg_sport_name_reporting), 'baseball') OR contains(lower(leg_sport_name_reporting), 'mlb') THEN 'Baseball'
  WHEN contains(lower(leg_sport_name_reporting), 'hockey') OR contains(lower(leg_sport_name_reporting), 'nhl') THEN 'Hockey'
  WHEN contains(lower(leg_sport_name_reporting), 'tennis') THEN 'Tennis'
  ELSE 'Other'
END AS sport_category
  FROM bet_legs
)
SELECT CAST(row_number() OVER (ORDER BY sport_category ASC, sport_name ASC NULLS FIRST) AS INTEGER) AS rank,
       sport_name, sport_category
FROM pairs
ORDER BY sport_category ASC, sport_name ASC NULLS FIRST
LIMIT 20
