-- Change in mean observed potential from 2024 to 2025 per location and calendar month.
WITH m AS (
  SELECT city, country, CAST(month(obs_date) AS INTEGER) AS month,
         avg(temp_c - 0.1 * humidity_pct) FILTER (WHERE year(obs_date) = 2024) AS potential_2024,
         avg(temp_c - 0.1 * humidity_pct) FILTER (WHERE year(obs_date) = 2025) AS potential_2025
  FROM readings WHERE source = 'API' AND year(obs_date) IN (2024, 2025)
  GROUP BY city, country, month(obs_date)
)
SELECT *, potential_2025 - potential_2024 AS change FROM m
WHERE potential_2024 IS NOT NULL AND potential_2025 IS NOT NULL
