-- Mean, min and max of daily mean potential per condition and country.
WITH daily AS (
  SELECT city, country, obs_date, condition, avg(temp_c - 0.1 * humidity_pct) AS avg_potential
  FROM readings GROUP BY city, country, obs_date, condition
)
SELECT condition, country, avg(avg_potential) AS condition_avg,
       min(avg_potential) AS condition_min, max(avg_potential) AS condition_max
FROM daily GROUP BY condition, country
