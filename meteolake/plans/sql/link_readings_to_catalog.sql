-- Readings with the nearest catalog location of the same name and country.
WITH places AS (
    SELECT DISTINCT city, country, lat, lon FROM readings
), nearest AS (
    SELECT p.city, p.country, p.lat, p.lon,
           arg_min(l.location_id, (coalesce(asin(sqrt(least(1, sin(radians(l.lat - p.lat) / 2) ** 2
               + cos(radians(p.lat)) * cos(radians(l.lat)) * sin(radians(l.lon - p.lon) / 2) ** 2))), 99), l.location_id)) AS location_id
    FROM places p
    JOIN locations l ON lower(trim(l.name)) = lower(trim(p.city))
        AND (p.country IS NULL OR lower(trim(l.country)) = lower(trim(p.country)))
    GROUP BY ALL
)
SELECT r.*, n.location_id
FROM readings r
LEFT JOIN nearest n ON r.city = n.city AND r.country IS NOT DISTINCT FROM n.country
    AND r.lat IS NOT DISTINCT FROM n.lat AND r.lon IS NOT DISTINCT FROM n.lon
