-- Counts and shares by race, ethnicity and gender label.
WITH l AS (
  SELECT coalesce(RACE, 'unknown') AS race, coalesce(ETHNICITY, 'unknown') AS ethnicity,
         CASE GENDER WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' ELSE 'Unknown' END AS gender
  FROM patient_features),
u AS (SELECT 'race' AS attribute, race AS value FROM l
      UNION ALL SELECT 'ethnicity', ethnicity FROM l
      UNION ALL SELECT 'gender', gender FROM l)
SELECT attribute, value, count(*) AS count, count(*) / (SELECT count(*) FROM patient_features) AS share
FROM u GROUP BY attribute, value
