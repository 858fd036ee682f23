-- Observed potential per country in bins five units wide (potential taken to 6 decimals).
WITH p AS (SELECT country, round(temp_c - 0.1 * humidity_pct, 6) AS potential FROM readings WHERE source = 'API')
SELECT country, CAST(floor(potential / 5) * 5 AS DOUBLE) AS bin_low, count(*) AS readings
FROM p WHERE potential IS NOT NULL GROUP BY country, bin_low
