-- Class counts with balanced and positive-class weights.
WITH y AS (SELECT CAST(DEATHDATE IS NOT NULL AS INTEGER) AS DECEASED FROM patients),
c AS (SELECT DECEASED, count(*) AS rows FROM y GROUP BY DECEASED),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE DECEASED = 0) AS neg,
             count(*) FILTER (WHERE DECEASED = 1) AS pos FROM y)
SELECT DECEASED, rows, n / (2.0 * rows) AS balanced_weight,
       CASE WHEN pos > 0 THEN neg / pos END AS positive_weight
FROM c, t
