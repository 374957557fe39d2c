-- Condition and medication counts in 20 equal-width bins each.
WITH v AS (SELECT 'CONDITION_COUNT' AS measure, CAST(CONDITION_COUNT AS DOUBLE) AS x FROM patient_features
           UNION ALL SELECT 'MEDICATION_COUNT', CAST(MEDICATION_COUNT AS DOUBLE) FROM patient_features),
s AS (SELECT measure, min(x) AS mn, max(x) AS mx FROM v WHERE x IS NOT NULL GROUP BY measure),
b AS (
  SELECT v.measure, mn, (mx - mn) / 20 AS w,
         CASE WHEN mx = mn THEN 1 ELSE least(20, CAST(floor((x - mn) / ((mx - mn) / 20)) AS INTEGER) + 1) END AS bin
  FROM v JOIN s USING (measure) WHERE x IS NOT NULL)
SELECT measure, bin, mn + (bin - 1) * w AS lo, mn + (bin - 1) * w + w AS hi, count(*) AS count
FROM b GROUP BY measure, bin, mn, w
