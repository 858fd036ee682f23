-- Longest run of days without an observed reading per location, with its first day.
WITH d AS (SELECT DISTINCT city, country, obs_date FROM readings WHERE source = 'API' AND obs_date IS NOT NULL),
g AS (SELECT city, country, obs_date, obs_date - lag(obs_date) OVER (PARTITION BY city, country ORDER BY obs_date) - 1 AS gap,
             lag(obs_date) OVER (PARTITION BY city, country ORDER BY obs_date) AS prev FROM d),
b AS (SELECT city, country, coalesce(max(gap), 0) AS longest FROM g GROUP BY city, country)
SELECT b.city, b.country, CAST(b.longest AS INTEGER) AS longest_gap_days,
       CASE WHEN b.longest > 0 THEN (SELECT CAST(min(g.prev) + 1 AS DATE) FROM g WHERE g.city IS NOT DISTINCT FROM b.city
            AND g.country IS NOT DISTINCT FROM b.country AND g.gap = b.longest) END AS gap_start
FROM b
