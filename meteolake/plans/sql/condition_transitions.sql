-- Changes of normalized condition between consecutive observed readings of a location.
WITH r AS (SELECT city, country, observed_at, lower(trim(condition)) AS norm FROM readings
           WHERE source = 'API' AND observed_at IS NOT NULL AND condition IS NOT NULL),
p AS (SELECT lag(norm) OVER (PARTITION BY city, country ORDER BY observed_at, norm) AS from_condition, norm AS to_condition FROM r)
SELECT from_condition, to_condition, count(*) AS transitions FROM p
WHERE from_condition IS NOT NULL AND from_condition <> to_condition GROUP BY ALL
