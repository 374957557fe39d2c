-- Z-scored model inputs in long form (cohort mean, population deviation; 0 becomes 1).
WITH f AS (SELECT * FROM patient_features),
codes AS (
  SELECT 'RACE' AS col, label, row_number() OVER (ORDER BY label COLLATE "C") - 1 AS code
  FROM (SELECT DISTINCT coalesce(RACE, 'unknown') AS label FROM f)
  UNION ALL
  SELECT 'ETHNICITY', label, row_number() OVER (ORDER BY label COLLATE "C") - 1
  FROM (SELECT DISTINCT coalesce(ETHNICITY, 'unknown') AS label FROM f)),
coded AS (
  SELECT f.Id, f.AGE, f.GENDER, r.code AS RACE, e.code AS ETHNICITY, f.HEALTHCARE_EXPENSES, f.INCOME,
         f.ICU_VISITS, f.CONDITION_COUNT, f.MEDICATION_COUNT, f.DIASTOLIC_BLOOD_PRESSURE,
         f.HEART_RATE, f.SYSTOLIC_BLOOD_PRESSURE
  FROM f
  JOIN codes r ON r.col = 'RACE' AND r.label = coalesce(f.RACE, 'unknown')
  JOIN codes e ON e.col = 'ETHNICITY' AND e.label = coalesce(f.ETHNICITY, 'unknown')),
l AS (
  SELECT Id, 'AGE' AS feature, CAST(AGE AS DOUBLE) AS v FROM coded
  UNION ALL SELECT Id, 'GENDER', GENDER FROM coded
  UNION ALL SELECT Id, 'RACE', RACE FROM coded
  UNION ALL SELECT Id, 'ETHNICITY', ETHNICITY FROM coded
  UNION ALL SELECT Id, 'HEALTHCARE_EXPENSES', HEALTHCARE_EXPENSES FROM coded
  UNION ALL SELECT Id, 'INCOME', INCOME FROM coded
  UNION ALL SELECT Id, 'ICU_VISITS', ICU_VISITS FROM coded
  UNION ALL SELECT Id, 'CONDITION_COUNT', CONDITION_COUNT FROM coded
  UNION ALL SELECT Id, 'MEDICATION_COUNT', MEDICATION_COUNT FROM coded
  UNION ALL SELECT Id, 'DIASTOLIC_BLOOD_PRESSURE', DIASTOLIC_BLOOD_PRESSURE FROM coded
  UNION ALL SELECT Id, 'HEART_RATE', HEART_RATE FROM coded
  UNION ALL SELECT Id, 'SYSTOLIC_BLOOD_PRESSURE', SYSTOLIC_BLOOD_PRESSURE FROM coded),
s AS (SELECT feature, avg(v) AS mu, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS sd
      FROM l GROUP BY feature)
SELECT l.Id, l.feature, (l.v - s.mu) / s.sd AS z FROM l JOIN s USING (feature)
