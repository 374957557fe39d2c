-- Any risk flag as a screen for death, as a classification report.
WITH f AS (SELECT DISTINCT ON (Id) * FROM patient_features),
p AS (SELECT DECEASED AS y,
             CASE WHEN AGE > 75 OR ICU_VISITS > 0 OR CONDITION_COUNT > 5 OR INCOME < 30000
                       OR SYSTOLIC_BLOOD_PRESSURE > 160 OR MEDICATION_COUNT > 8 THEN 1 ELSE 0 END AS p
      FROM f),
c AS (SELECT CAST(count(*) FILTER (WHERE y = 1 AND p = 1) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE y = 0 AND p = 1) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE y = 0 AND p = 0) AS DOUBLE) AS tn,
             CAST(count(*) FILTER (WHERE y = 1 AND p = 0) AS DOUBLE) AS fn FROM p),
m AS (SELECT *,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM c),
g AS (SELECT *,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
             CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
             s0 + s1 AS t FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, r1 AS specificity, CAST(s0 AS BIGINT) AS support FROM g
UNION ALL SELECT '1', p1, r1, f1, r0, CAST(s1 AS BIGINT) FROM g
UNION ALL SELECT 'accuracy', CASE WHEN t > 0 THEN (tp + tn) / t ELSE 0 END, CASE WHEN t > 0 THEN (tp + tn) / t ELSE 0 END,
                 CASE WHEN t > 0 THEN (tp + tn) / t ELSE 0 END, NULL, CAST(t AS BIGINT) FROM g
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (r1 + r0) / 2, CAST(t AS BIGINT) FROM g
UNION ALL SELECT 'weighted avg',
                 CASE WHEN t > 0 THEN (p0 * s0 + p1 * s1) / t ELSE 0 END,
                 CASE WHEN t > 0 THEN (r0 * s0 + r1 * s1) / t ELSE 0 END,
                 CASE WHEN t > 0 THEN (f0 * s0 + f1 * s1) / t ELSE 0 END,
                 CASE WHEN t > 0 THEN (r1 * s0 + r0 * s1) / t ELSE 0 END, CAST(t AS BIGINT) FROM g
