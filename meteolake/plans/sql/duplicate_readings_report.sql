-- Exact copies and reprocessed versions of readings per source.
WITH f AS (SELECT source, count(*) AS n FROM readings GROUP BY ALL),
t AS (SELECT DISTINCT * FROM readings),
a AS (SELECT source, count(*) AS distinct_rows FROM t GROUP BY source),
b AS (SELECT source, count(*) AS d12 FROM (SELECT DISTINCT city, region, country, lat, lon, observed_at, obs_date, temp_c,
       humidity_pct, pressure_mb, condition, source FROM readings) GROUP BY source)
SELECT f.source, f.n AS rows, a.distinct_rows, f.n - a.distinct_rows AS exact_copies, a.distinct_rows - b.d12 AS reprocessed
FROM f JOIN a ON f.source IS NOT DISTINCT FROM a.source JOIN b ON f.source IS NOT DISTINCT FROM b.source
