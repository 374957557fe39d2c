-- Integer codes of race and ethnicity labels in code-point order.
WITH l AS (SELECT 'RACE' AS "column", coalesce(RACE, 'unknown') AS label FROM patients
           UNION ALL SELECT 'ETHNICITY', coalesce(ETHNICITY, 'unknown') FROM patients),
c AS (SELECT "column", label, count(*) AS rows FROM l GROUP BY 1, 2)
SELECT "column", label,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY label COLLATE "C") - 1 AS INTEGER) AS code,
       rows
FROM c
