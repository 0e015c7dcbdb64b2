WITH legs AS (
  SELECT 'online' AS channel, * FROM bet_legs
  UNION ALL BY NAME SELECT 'retail' AS channel, * FROM gameplay_legs
  UNION ALL BY NAME SELECT 'canada' AS channel, * FROM can_bet_legs
),
loads AS (
  SELECT channel, load_date, count(*) AS row_count,
         count(*) FILTER (WHERE bet_id IS NULL OR bet_placed_local_ts IS NULL
                          OR leg_sport_name_reporting IS NULL OR bet_portion IS NULL) AS incomplete_count
  FROM legs GROUP BY ALL
),
single AS (SELECT channel, load_date, count(*) AS n FROM (SELECT DISTINCT * FROM legs) GROUP BY ALL),
listed AS (
  SELECT c.channel, d.load_date
  FROM (SELECT DISTINCT load_date FROM legs) d, (VALUES ('online'), ('retail'), ('canada')) c(channel)
),
filled AS (
  SELECT channel, load_date, coalesce(row_count, 0) AS row_count, coalesce(row_count - n, 0) AS copy_count,
         coalesce(incomplete_count, 0) AS incomplete_count
  FROM listed LEFT JOIN loads USING (channel, load_date) LEFT JOIN single USING (channel, load_date)
)
SELECT *, row_count / nullif(usual_rows, 0) AS level
FROM (
  SELECT *, avg(row_count) OVER (PARTITION BY channel ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
  FROM filled
)
