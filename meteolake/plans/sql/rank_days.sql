-- Daily rows with their rank from the best and from the worst mean; NULL means last in both.
WITH daily AS (
  SELECT city, country, obs_date, condition, avg(temp_c - 0.1 * humidity_pct) AS avg_potential
  FROM readings GROUP BY city, country, obs_date, condition
)
SELECT city, country, obs_date, condition, avg_potential,
  CAST(row_number() OVER (PARTITION BY city, country ORDER BY round(avg_potential, 6) DESC NULLS LAST,
                     obs_date ASC NULLS LAST, condition ASC NULLS LAST) AS INTEGER) AS rank_best,
  CAST(row_number() OVER (PARTITION BY city, country ORDER BY round(avg_potential, 6) ASC NULLS LAST,
                     obs_date ASC NULLS LAST, condition ASC NULLS LAST) AS INTEGER) AS rank_worst
FROM daily
