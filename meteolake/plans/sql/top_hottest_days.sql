-- Ten hottest location-days per country by daily maximum temperature.
WITH d AS (SELECT city, country, obs_date, max(temp_c) AS temp_max FROM readings
           WHERE source = 'API' AND obs_date IS NOT NULL AND temp_c IS NOT NULL GROUP BY city, country, obs_date),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY temp_max DESC, city ASC NULLS LAST, obs_date ASC) AS rank FROM d)
SELECT country, CAST(rank AS INTEGER) AS rank, city, obs_date, temp_max FROM r WHERE rank <= 10
