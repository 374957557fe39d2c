-- Mortality rate and size by gender, race and ethnicity label.
WITH l AS (
  SELECT coalesce(RACE, 'unknown') AS race, coalesce(ETHNICITY, 'unknown') AS ethnicity,
         CASE GENDER WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' ELSE 'Unknown' END AS gender, DECEASED
  FROM patient_features),
u AS (SELECT 'race' AS attribute, race AS value, DECEASED FROM l
      UNION ALL SELECT 'ethnicity', ethnicity, DECEASED FROM l
      UNION ALL SELECT 'gender', gender, DECEASED FROM l)
SELECT attribute, value, count(*) AS n, CAST(sum(DECEASED) AS BIGINT) AS deaths,
       avg(DECEASED) AS mortality_rate
FROM u GROUP BY attribute, value
