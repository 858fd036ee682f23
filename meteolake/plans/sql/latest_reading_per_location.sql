-- Most recent observed reading per location (ties on both timestamps broken arbitrarily; values agree here).
SELECT city, country, observed_at, processed_at, temp_c, humidity_pct, condition FROM (
  SELECT *, row_number() OVER (PARTITION BY city, country ORDER BY observed_at DESC, processed_at DESC,
                               temp_c DESC, humidity_pct DESC, condition DESC) AS r
  FROM readings WHERE source = 'API' AND observed_at IS NOT NULL) WHERE r = 1
