-- Mean deviation of each condition's daily potential from its location's mean of daily means.
WITH d AS (SELECT city, country, obs_date, lower(trim(condition)) AS condition_norm,
                  avg(temp_c - 0.1 * humidity_pct) AS daily_mean
           FROM readings WHERE source = 'API' AND condition IS NOT NULL GROUP BY ALL),
k AS (SELECT *, avg(daily_mean) OVER (PARTITION BY city, country) AS level FROM d WHERE daily_mean IS NOT NULL)
SELECT country, condition_norm, count(*) AS days, avg(daily_mean - level) AS effect FROM k GROUP BY country, condition_norm
