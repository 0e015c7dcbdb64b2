SELECT leg_sport_name_reporting AS sport_name,
       count(*) AS bet_count,
       CAST(sum(bet_portion) AS DECIMAL(28,2)) AS total_stake,
       CASE WHEN count(bet_portion) = 0 THEN NULL
            ELSE CAST(sum(bet_portion) AS DOUBLE) / CAST(count(bet_portion) AS DOUBLE) END AS avg_stake
FROM bet_legs
GROUP BY ALL
