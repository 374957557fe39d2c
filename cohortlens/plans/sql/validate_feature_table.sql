-- Data-quality findings of the feature table, one row per check and column.
WITH f AS (SELECT * FROM patient_features),
c AS (
  SELECT count(*) AS n,
         count(*) - (count(DISTINCT Id) + CASE WHEN count(*) FILTER (WHERE Id IS NULL) > 0 THEN 1 ELSE 0 END) AS dupes,
         count(*) FILTER (WHERE AGE IS NOT NULL AND NOT AGE BETWEEN 0 AND 120) AS r_age,
         count(*) FILTER (WHERE DIASTOLIC_BLOOD_PRESSURE IS NOT NULL AND NOT DIASTOLIC_BLOOD_PRESSURE BETWEEN 40 AND 150) AS r_dia,
         count(*) FILTER (WHERE SYSTOLIC_BLOOD_PRESSURE IS NOT NULL AND NOT SYSTOLIC_BLOOD_PRESSURE BETWEEN 60 AND 250) AS r_sys,
         count(*) FILTER (WHERE HEART_RATE IS NOT NULL AND NOT HEART_RATE BETWEEN 30 AND 200) AS r_hr,
         count(*) FILTER (WHERE DECEASED IS NULL OR DECEASED NOT IN (0, 1)) AS d_dec,
         count(*) FILTER (WHERE GENDER IS NULL OR GENDER NOT IN (0, 1)) AS d_gen,
         count(*) FILTER (WHERE Id IS NULL) AS n_id, count(*) FILTER (WHERE AGE IS NULL) AS n_age,
         count(*) FILTER (WHERE GENDER IS NULL) AS n_gen, count(*) FILTER (WHERE DECEASED IS NULL) AS n_dec,
         count(*) FILTER (WHERE ICU_VISITS IS NULL) AS n_icu,
         count(*) FILTER (WHERE CONDITION_COUNT IS NULL) AS n_cond,
         count(*) FILTER (WHERE MEDICATION_COUNT IS NULL) AS n_med
  FROM f),
r AS (
  SELECT 'shape' AS "check", '-' AS "column", 'fatal' AS severity, CASE WHEN n = 0 THEN 1 ELSE 0 END AS v FROM c
  UNION ALL SELECT 'unique', 'Id', 'error', dupes FROM c
  UNION ALL SELECT 'range', 'AGE', 'error', r_age FROM c
  UNION ALL SELECT 'range', 'DIASTOLIC_BLOOD_PRESSURE', 'warning', r_dia FROM c
  UNION ALL SELECT 'range', 'SYSTOLIC_BLOOD_PRESSURE', 'warning', r_sys FROM c
  UNION ALL SELECT 'range', 'HEART_RATE', 'warning', r_hr FROM c
  UNION ALL SELECT 'domain', 'DECEASED', 'error', d_dec FROM c
  UNION ALL SELECT 'domain', 'GENDER', 'error', d_gen FROM c
  UNION ALL SELECT 'not_null', 'Id', 'error', n_id FROM c
  UNION ALL SELECT 'not_null', 'AGE', 'error', n_age FROM c
  UNION ALL SELECT 'not_null', 'GENDER', 'error', n_gen FROM c
  UNION ALL SELECT 'not_null', 'DECEASED', 'error', n_dec FROM c
  UNION ALL SELECT 'not_null', 'ICU_VISITS', 'error', n_icu FROM c
  UNION ALL SELECT 'not_null', 'CONDITION_COUNT', 'error', n_cond FROM c
  UNION ALL SELECT 'not_null', 'MEDICATION_COUNT', 'error', n_med FROM c)
SELECT "check", "column", severity, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM r
