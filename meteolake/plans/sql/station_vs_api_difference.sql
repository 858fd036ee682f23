-- Daily station minus API mean temperature where both exist.
WITH d AS (SELECT city, country, obs_date, avg(temp_c) FILTER (WHERE source = 'API') AS api_temp_avg,
                  avg(temp_c) FILTER (WHERE source = 'Station') AS station_temp_avg
           FROM readings WHERE temp_c IS NOT NULL GROUP BY city, country, obs_date)
SELECT *, station_temp_avg - api_temp_avg AS difference FROM d
WHERE api_temp_avg IS NOT NULL AND station_temp_avg IS NOT NULL
