-- Observed days, predicted days and days with both per location.
WITH d AS (SELECT city, country, obs_date, bool_or(source = 'API') AS o, bool_or(source = 'Model') AS p
           FROM readings WHERE obs_date IS NOT NULL AND source IN ('API', 'Model') GROUP BY ALL)
SELECT city, country, count(*) FILTER (WHERE o) AS observed_days, count(*) FILTER (WHERE p) AS predicted_days,
       count(*) FILTER (WHERE o AND p) AS both_days,
       CASE WHEN count(*) FILTER (WHERE o) > 0 THEN (count(*) FILTER (WHERE o AND p)) / (count(*) FILTER (WHERE o)) END AS prediction_share
FROM d GROUP BY city, country
