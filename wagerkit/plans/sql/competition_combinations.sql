WITH held AS (
  SELECT DISTINCT bet_id, lower(replace(trim(leg_competition_name_reporting, ' '), 'İ', 'i' || chr(775))) AS competition
  FROM (SELECT * FROM bet_legs UNION ALL BY NAME SELECT * FROM gameplay_legs UNION ALL BY NAME SELECT * FROM can_bet_legs)
  WHERE bet_id IS NOT NULL AND leg_competition_name_reporting IS NOT NULL
),
bets AS (SELECT competition, count(*) AS n FROM held GROUP BY competition),
pairs AS (
  SELECT a.competition AS competition_a, b.competition AS competition_b, count(*) AS bet_count
  FROM held a JOIN held b ON a.bet_id = b.bet_id AND a.competition < b.competition
  GROUP BY ALL
)
SELECT competition_a, competition_b, bet_count,
       bet_count::DOUBLE * (SELECT count(DISTINCT bet_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN bets a ON a.competition = competition_a JOIN bets b ON b.competition = competition_b
