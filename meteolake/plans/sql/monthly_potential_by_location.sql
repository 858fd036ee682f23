-- Monthly mean observed potential per location, with reading and day counts.
SELECT city, country, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS readings,
       count(DISTINCT obs_date) AS days, avg(temp_c - 0.1 * humidity_pct) AS avg_potential
FROM readings WHERE source = 'API' AND obs_date IS NOT NULL
GROUP BY city, country, month
