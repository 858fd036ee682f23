-- City names used in more than one country.
SELECT city, count(DISTINCT country) AS countries, count(*) AS readings
FROM readings WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city HAVING count(DISTINCT country) >= 2
