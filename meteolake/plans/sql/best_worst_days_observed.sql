-- Best and worst daily row per location from observations only; a row that is both is reported once as the max.
WITH daily AS (
  SELECT city, country, obs_date, condition, avg(temp_c - 0.1 * humidity_pct) AS avg_potential
  FROM readings WHERE source = 'API' GROUP BY city, country, obs_date, condition
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY city, country ORDER BY round(avg_potential, 6) DESC NULLS LAST,
                       obs_date ASC NULLS LAST, condition ASC NULLS LAST) AS rank_best,
    row_number() OVER (PARTITION BY city, country ORDER BY round(avg_potential, 6) ASC NULLS LAST,
                       obs_date ASC NULLS LAST, condition ASC NULLS LAST) AS rank_worst
  FROM daily WHERE avg_potential IS NOT NULL
)
SELECT city, country, obs_date, avg_potential,
       CASE WHEN rank_best = 1 THEN 'MAX_POTENTIAL' ELSE 'MIN_POTENTIAL' END AS day_type, condition
FROM ranked WHERE rank_best = 1 OR rank_worst = 1
