-- Mean energy potential per location, day and condition.
SELECT city, country, obs_date, condition,
       avg(temp_c - 0.1 * humidity_pct) AS avg_potential
FROM readings
GROUP BY city, country, obs_date, condition
