WITH latest AS (
  SELECT id, date, status, stake, returns FROM ledger_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC, change_id DESC) = 1
),
ledger AS (
  SELECT * FROM latest
  UNION ALL
  SELECT id, date, status, stake, returns FROM bet_ledger WHERE id NOT IN (SELECT id FROM latest)
),
sports AS (
  SELECT DISTINCT bet_id AS id, CASE
    WHEN regexp_matches(lower(leg_sport_name_reporting), 'football|soccer') THEN 'Football'
    WHEN regexp_matches(lower(leg_sport_name_reporting), 'basketball|nba') THEN 'Basketball'
    WHEN regexp_matches(lower(leg_sport_name_reporting), 'baseball|mlb') THEN 'Baseball'
    WHEN regexp_matches(lower(leg_sport_name_reporting), 'hockey|nhl') THEN 'Hockey'
    WHEN regexp_matches(lower(leg_sport_name_reporting), 'tennis') THEN 'Tennis'
    ELSE 'Other' END AS category
  FROM bet_legs WHERE leg_sport_name_reporting IS NOT NULL
),
categories AS (
  SELECT id, CASE WHEN count(*) > 1 THEN 'Mixed' ELSE min(category) END AS sport_category FROM sports GROUP BY id
)
SELECT *, 100.0 * gross_win::DOUBLE / nullif(total_stake::DOUBLE, 0) AS hold_percent
FROM (
  SELECT date_trunc('month', date)::DATE AS month, sport_category, count(*) AS bet_count,
         count(*) FILTER (WHERE returns IS NULL) AS unpriced_bets,
         sum(stake) FILTER (WHERE returns IS NOT NULL) AS total_stake,
         sum(returns) AS total_returns,
         sum(stake - returns) AS gross_win
  FROM ledger LEFT JOIN categories USING (id)
  WHERE date IS NOT NULL AND status <> 'pending'
  GROUP BY ALL
)
