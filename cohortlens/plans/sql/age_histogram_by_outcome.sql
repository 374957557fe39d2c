-- Age in 5-year bins per outcome.
SELECT DECEASED, CAST(5 * floor(AGE / 5) AS INTEGER) AS age_from,
       CAST(5 * floor(AGE / 5) + 5 AS INTEGER) AS age_to, count(*) AS count
FROM patient_features WHERE AGE IS NOT NULL
GROUP BY 1, 2, 3
