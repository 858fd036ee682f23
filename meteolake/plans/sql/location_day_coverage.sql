-- Span of observed days per location and the days missing inside it.
SELECT city, country, min(obs_date) AS first_day, max(obs_date) AS last_day,
       count(DISTINCT obs_date) AS days_with_readings,
       greatest(0, (max(obs_date) - min(obs_date) + 1) - count(DISTINCT obs_date)) AS missing_days
FROM readings WHERE source = 'API' AND obs_date IS NOT NULL
GROUP BY city, country
