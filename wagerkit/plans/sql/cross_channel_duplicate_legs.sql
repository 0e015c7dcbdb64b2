WITH o AS (
  SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting,
         leg_market_name_reporting, bet_portion, load_date, count(*) AS online_count
  FROM bet_legs GROUP BY ALL
), c AS (
  SELECT bet_id, leg_number, bet_placed_local_ts, leg_sport_name_reporting, leg_competition_name_reporting,
         leg_market_name_reporting, bet_portion, load_date, count(*) AS canada_count
  FROM can_bet_legs GROUP BY ALL
)
SELECT o.bet_id, o.leg_number, o.bet_placed_local_ts, o.leg_sport_name_reporting, o.leg_competition_name_reporting,
       o.leg_market_name_reporting, o.bet_portion, o.load_date, o.online_count, c.canada_count
FROM o JOIN c
  ON o.bet_id IS NOT DISTINCT FROM c.bet_id
 AND o.leg_number IS NOT DISTINCT FROM c.leg_number
 AND o.bet_placed_local_ts IS NOT DISTINCT FROM c.bet_placed_local_ts
 AND o.leg_sport_name_reporting IS NOT DISTINCT FROM c.leg_sport_name_reporting
 AND o.leg_competition_name_reporting IS NOT DISTINCT FROM c.leg_competition_name_reporting
 AND o.leg_market_name_reporting IS NOT DISTINCT FROM c.leg_market_name_reporting
 AND o.bet_portion IS NOT DISTINCT FROM c.bet_portion
 AND o.load_date IS NOT DISTINCT FROM c.load_date
