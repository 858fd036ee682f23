-- Daily observed weather statistics per location.
SELECT city, country, obs_date, count(*) AS readings, min(temp_c) AS temp_min, max(temp_c) AS temp_max,
       avg(temp_c) AS temp_avg, avg(humidity_pct) AS humidity_avg, avg(pressure_mb) AS pressure_avg
FROM readings WHERE source = 'API'
GROUP BY city, country, obs_date
