-- Days more than three sample deviations away from the location's monthly mean potential.
WITH d AS (SELECT city, country, obs_date, avg(temp_c - 0.1 * humidity_pct) AS daily_potential FROM readings
           WHERE source = 'API' AND obs_date IS NOT NULL GROUP BY city, country, obs_date),
s AS (SELECT *, count(*) OVER w AS n, avg(daily_potential) OVER w AS month_mean, stddev_samp(daily_potential) OVER w AS month_std
      FROM d WHERE daily_potential IS NOT NULL WINDOW w AS (PARTITION BY city, country, date_trunc('month', obs_date)))
SELECT city, country, obs_date, daily_potential, month_mean, month_std, (daily_potential - month_mean) / month_std AS z
FROM s WHERE n >= 3 AND month_std > 0 AND abs(daily_potential - month_mean) > 3 * month_std
