SELECT * FROM bet_legs
UNION ALL
SELECT * FROM can_bet_legs
