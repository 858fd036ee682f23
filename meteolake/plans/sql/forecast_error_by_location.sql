-- Error statistics of predicted against observed daily potential per location.
WITH o AS (SELECT city, country, obs_date,
                  avg(temp_c - 0.1 * humidity_pct) FILTER (WHERE source = 'API') AS observed,
                  avg(temp_c - 0.1 * humidity_pct) FILTER (WHERE source = 'Model') AS predicted
           FROM readings GROUP BY city, country, obs_date)
SELECT city, country, count(*) AS days, avg(abs(observed - predicted)) AS mae,
       sqrt(avg((observed - predicted) * (observed - predicted))) AS rmse, avg(observed - predicted) AS bias
FROM o WHERE observed IS NOT NULL AND predicted IS NOT NULL GROUP BY city, country
