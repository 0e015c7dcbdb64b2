WITH c AS (
  SELECT leg_competition_name_reporting AS competition_name, count(*) AS leg_count
  FROM bet_legs
  GROUP BY ALL
)
SELECT competition_name, leg_count,
       COALESCE(CAST(leg_count AS DOUBLE) * 100.0::DOUBLE / NULLIF(CAST(sum(leg_count) OVER () AS DOUBLE), 0), 0.0) AS share_percent,
       CAST(row_number() OVER (ORDER BY leg_count DESC, competition_name ASC NULLS LAST) AS INTEGER) AS rank
FROM c
