-- Canonical form of each raw condition text (trim and lower-case), with its row count.
SELECT condition AS condition_raw, lower(trim(condition)) AS condition_norm, count(*) AS readings
FROM readings GROUP BY condition
