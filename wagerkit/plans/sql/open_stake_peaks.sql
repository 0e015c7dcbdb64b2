WITH winners AS (
  SELECT id, date FROM ledger_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) = 1
), ledger AS (
  SELECT id, date FROM winners
  UNION ALL
  SELECT id, date FROM bet_ledger WHERE id NOT IN (SELECT id FROM winners)
), legs AS (
  SELECT DISTINCT * FROM bet_legs WHERE bet_id IS NOT NULL
), times AS (
  SELECT bet_id, min(bet_placed_local_ts) AS opened FROM legs GROUP BY bet_id
), intervals AS (
  SELECT lower(replace(trim(leg_competition_name_reporting, ' '), 'İ', 'i̇')) AS competition_name, bet_id,
         coalesce(sum(bet_portion), 0) AS stake, any_value(opened) AS opened,
         any_value(date + 1)::TIMESTAMP AS closed
  FROM legs JOIN times USING (bet_id) JOIN ledger ON id = bet_id
  WHERE leg_competition_name_reporting IS NOT NULL AND opened IS NOT NULL
    AND (date IS NULL OR opened < (date + 1)::TIMESTAMP)
  GROUP BY 1, 2
), moments AS (
  SELECT DISTINCT competition_name, opened AS moment FROM intervals
), levels AS (
  SELECT m.competition_name, m.moment, sum(stake) AS stake, count(*) AS bets
  FROM moments m JOIN intervals i ON i.competition_name = m.competition_name
   AND i.opened <= m.moment AND (i.closed IS NULL OR i.closed > m.moment)
  GROUP BY 1, 2
)
SELECT competition_name, stake::DECIMAL(28,2) AS peak_stake, moment AS peak_start, bets AS open_bets
FROM levels QUALIFY row_number() OVER (PARTITION BY competition_name ORDER BY stake DESC, moment) = 1
