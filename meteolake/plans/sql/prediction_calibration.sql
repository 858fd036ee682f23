-- Least-squares line from predicted to observed daily potential per country.
WITH o AS (SELECT city, country, obs_date,
                  avg(temp_c - 0.1 * humidity_pct) FILTER (WHERE source = 'API') AS observed,
                  avg(temp_c - 0.1 * humidity_pct) FILTER (WHERE source = 'Model') AS predicted
           FROM readings GROUP BY city, country, obs_date),
s AS (SELECT country, count(*) AS days, covar_pop(observed, predicted) AS c, var_pop(predicted) AS vp,
             var_pop(observed) AS vo, avg(observed) AS mo, avg(predicted) AS mp
      FROM o WHERE observed IS NOT NULL AND predicted IS NOT NULL GROUP BY country)
SELECT country, days, CASE WHEN days >= 2 AND vp > 0 THEN c / vp END AS slope,
       CASE WHEN days >= 2 AND vp > 0 THEN mo - c / vp * mp END AS intercept,
       CASE WHEN days >= 2 AND vp > 0 AND vo > 0 THEN c * c / (vp * vo) END AS r2
FROM s
