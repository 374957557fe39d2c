-- Encounters per start year.
SELECT CAST(year(START) AS INTEGER) AS year, count(*) AS count
FROM encounters WHERE START IS NOT NULL GROUP BY 1
