-- Month-of-year normals per location over all observed years.
SELECT city, country, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS readings,
       count(DISTINCT year(obs_date)) AS years, avg(temp_c) AS temp_avg, avg(humidity_pct) AS humidity_avg
FROM readings WHERE source = 'API' AND obs_date IS NOT NULL
GROUP BY city, country, month(obs_date)
