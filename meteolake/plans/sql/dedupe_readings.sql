-- Each distinct readings row once.
SELECT DISTINCT * FROM readings
