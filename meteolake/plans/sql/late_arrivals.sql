-- Rows, late rows and the largest processing delay per source and UTC month of observation.
SELECT source, CAST(date_trunc('month', observed_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(processed_at) - epoch_us(observed_at) > 86400000000) AS late_rows,
       max(epoch_us(processed_at) - epoch_us(observed_at)) / 3600000000.0 AS max_delay_hours
FROM readings WHERE observed_at IS NOT NULL GROUP BY ALL
