-- Daily observed potential with its trailing seven-calendar-day mean.
WITH d AS (SELECT city, country, obs_date, avg(temp_c - 0.1 * humidity_pct) AS daily_potential FROM readings
           WHERE source = 'API' AND obs_date IS NOT NULL GROUP BY city, country, obs_date)
SELECT city, country, obs_date, daily_potential,
       avg(daily_potential) OVER w AS rolling_7d, CAST(count(daily_potential) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (PARTITION BY city, country ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
