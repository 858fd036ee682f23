-- Mean observed temperature by UTC hour of day per location.
SELECT city, country, CAST(hour(observed_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS readings,
       avg(temp_c) AS temp_avg
FROM readings WHERE source = 'API' AND observed_at IS NOT NULL
GROUP BY city, country, hour
