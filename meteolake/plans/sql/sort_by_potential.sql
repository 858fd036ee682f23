-- All daily rows in one total order, best mean first, numbered from 1.
WITH daily AS (
  SELECT city, country, obs_date, condition, avg(temp_c - 0.1 * humidity_pct) AS avg_potential
  FROM readings GROUP BY city, country, obs_date, condition
)
SELECT row_number() OVER (ORDER BY round(avg_potential, 6) DESC NULLS LAST, city ASC NULLS LAST,
                          country ASC NULLS LAST, obs_date ASC NULLS LAST, condition ASC NULLS LAST) AS position,
       city, country, obs_date, condition, avg_potential
FROM daily
