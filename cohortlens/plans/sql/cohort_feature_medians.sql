-- Exact medians and missing counts of the fill columns, before the fill.
WITH base AS (
  SELECT Id,
         CAST(floor(date_diff('day', BIRTHDATE, coalesce(DEATHDATE, DATE '2025-01-01')) / 365.0) AS INTEGER) AS AGE,
         HEALTHCARE_EXPENSES, INCOME
  FROM patients),
obs AS (
  SELECT PATIENT,
         avg(CASE WHEN DESCRIPTION = 'Diastolic Blood Pressure' THEN v END) AS DIASTOLIC_BLOOD_PRESSURE,
         avg(CASE WHEN DESCRIPTION = 'Heart rate' THEN v END) AS HEART_RATE,
         avg(CASE WHEN DESCRIPTION = 'Systolic Blood Pressure' THEN v END) AS SYSTOLIC_BLOOD_PRESSURE
  FROM (SELECT PATIENT, DESCRIPTION,
               CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                    THEN TRY_CAST(regexp_extract(VALUE, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS v
        FROM observations
        WHERE DESCRIPTION IN ('Diastolic Blood Pressure', 'Heart rate', 'Systolic Blood Pressure'))
  GROUP BY PATIENT),
j AS (SELECT b.*, o.DIASTOLIC_BLOOD_PRESSURE, o.HEART_RATE, o.SYSTOLIC_BLOOD_PRESSURE
      FROM base b LEFT JOIN obs o ON b.Id = o.PATIENT),
u AS (SELECT 'AGE' AS feature, CAST(AGE AS DOUBLE) AS x FROM j
      UNION ALL SELECT 'HEALTHCARE_EXPENSES', HEALTHCARE_EXPENSES FROM j
      UNION ALL SELECT 'INCOME', INCOME FROM j
      UNION ALL SELECT 'DIASTOLIC_BLOOD_PRESSURE', DIASTOLIC_BLOOD_PRESSURE FROM j
      UNION ALL SELECT 'HEART_RATE', HEART_RATE FROM j
      UNION ALL SELECT 'SYSTOLIC_BLOOD_PRESSURE', SYSTOLIC_BLOOD_PRESSURE FROM j)
SELECT feature, quantile_cont(x, 0.5) AS median, count(*) FILTER (WHERE x IS NULL) AS missing
FROM u GROUP BY feature
