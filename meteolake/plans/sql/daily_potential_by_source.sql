-- Mean energy potential per location, day and source.
SELECT city, country, obs_date, source,
       avg(temp_c - 0.1 * humidity_pct) AS avg_potential
FROM readings
GROUP BY city, country, obs_date, source
