-- Error of predictions per country and whole days from their first processing to the predicted time.
WITH predictions AS (
    SELECT city, country, obs_date, observed_at, temp_c - 0.1 * humidity_pct AS potential, min(processed_at) AS issued_at
    FROM readings
    WHERE source = 'Model' AND observed_at IS NOT NULL AND temp_c IS NOT NULL AND humidity_pct IS NOT NULL
    GROUP BY city, region, country, lat, lon, observed_at, obs_date, temp_c, humidity_pct, pressure_mb, condition
), observed AS (
    SELECT city, country, obs_date, avg(temp_c - 0.1 * humidity_pct) AS observed
    FROM readings WHERE source = 'API' GROUP BY ALL
)
SELECT p.country, floor((epoch_us(p.observed_at) - epoch_us(p.issued_at)) / 86400000000)::INT AS lead_days,
       count(*) AS predictions, avg(abs(o.observed - p.potential)) AS mae, avg(o.observed - p.potential) AS bias
FROM predictions p
JOIN observed o ON p.city IS NOT DISTINCT FROM o.city AND p.country IS NOT DISTINCT FROM o.country
    AND p.obs_date IS NOT DISTINCT FROM o.obs_date
WHERE o.observed IS NOT NULL
GROUP BY ALL
