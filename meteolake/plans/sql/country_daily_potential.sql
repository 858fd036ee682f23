-- Daily observed potential per country with the number of reporting locations.
SELECT country, obs_date, count(DISTINCT city) AS locations, count(*) AS readings,
       avg(temp_c - 0.1 * humidity_pct) AS avg_potential
FROM readings WHERE source = 'API'
GROUP BY country, obs_date
