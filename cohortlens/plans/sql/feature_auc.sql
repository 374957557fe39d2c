-- Exact AUC of each numeric feature as a death score; ties count one half.
WITH f AS (SELECT * FROM patient_features),
l AS (SELECT 'AGE' AS feature, CAST(AGE AS DOUBLE) AS s, DECEASED AS y FROM f
      UNION ALL SELECT 'GENDER', GENDER, DECEASED FROM f
      UNION ALL SELECT 'HEALTHCARE_EXPENSES', HEALTHCARE_EXPENSES, DECEASED FROM f
      UNION ALL SELECT 'INCOME', INCOME, DECEASED FROM f
      UNION ALL SELECT 'ICU_VISITS', ICU_VISITS, DECEASED FROM f
      UNION ALL SELECT 'CONDITION_COUNT', CONDITION_COUNT, DECEASED FROM f
      UNION ALL SELECT 'MEDICATION_COUNT', MEDICATION_COUNT, DECEASED FROM f
      UNION ALL SELECT 'DIASTOLIC_BLOOD_PRESSURE', DIASTOLIC_BLOOD_PRESSURE, DECEASED FROM f
      UNION ALL SELECT 'HEART_RATE', HEART_RATE, DECEASED FROM f
      UNION ALL SELECT 'SYSTOLIC_BLOOD_PRESSURE', SYSTOLIC_BLOOD_PRESSURE, DECEASED FROM f),
g AS (SELECT feature, s, sum(y) AS pos, sum(1 - y) AS neg FROM l WHERE s IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(neg) OVER (PARTITION BY feature ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
      FROM g)
SELECT feature, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY feature
