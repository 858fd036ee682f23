-- Hot days (max >= 30) and frost days (min <= 0) per location and year.
WITH d AS (
  SELECT city, country, obs_date, min(temp_c) AS t_min, max(temp_c) AS t_max
  FROM readings WHERE source = 'API' AND obs_date IS NOT NULL AND temp_c IS NOT NULL
  GROUP BY city, country, obs_date
)
SELECT city, country, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE t_max >= 30.0) AS hot_days, count(*) FILTER (WHERE t_min <= 0.0) AS frost_days
FROM d GROUP BY city, country, year(obs_date)
