-- Daily mean temperature for every day of a location's span, interpolating missing days.
WITH d AS (SELECT city, country, obs_date, avg(temp_c) AS temp_avg FROM readings
           WHERE source = 'API' AND obs_date IS NOT NULL AND temp_c IS NOT NULL GROUP BY city, country, obs_date),
n AS (SELECT *, lead(obs_date) OVER w AS d1, lead(temp_avg) OVER w AS v1 FROM d
      WINDOW w AS (PARTITION BY city, country ORDER BY obs_date)),
g AS (SELECT city, country, CAST(x.day AS DATE) AS obs_date,
             temp_avg + (v1 - temp_avg) * (CAST(x.day AS DATE) - n.obs_date) / (d1 - n.obs_date) AS temp_avg, true AS filled
      FROM n, LATERAL (SELECT unnest(range(n.obs_date + INTERVAL 1 DAY, d1, INTERVAL 1 DAY)) AS day) x
      WHERE d1 - n.obs_date > 1)
SELECT city, country, obs_date, temp_avg, false AS filled FROM d
UNION ALL SELECT city, country, obs_date, temp_avg, filled FROM g
