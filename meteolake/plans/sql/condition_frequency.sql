-- Share of each normalized condition among a country's observed readings.
WITH c AS (SELECT country, lower(trim(condition)) AS condition_norm, count(*) AS readings FROM readings
           WHERE source = 'API' AND condition IS NOT NULL GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY country) AS share FROM c
