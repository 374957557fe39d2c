-- Income in 40 equal-width bins shared by both outcomes.
WITH s AS (SELECT min(INCOME) AS mn, max(INCOME) AS mx FROM patient_features WHERE INCOME IS NOT NULL),
b AS (
  SELECT DECEASED, mn, (mx - mn) / 40 AS w,
         CASE WHEN mx = mn THEN 1 ELSE least(40, CAST(floor((INCOME - mn) / ((mx - mn) / 40)) AS INTEGER) + 1) END AS bin
  FROM patient_features, s WHERE INCOME IS NOT NULL)
SELECT DECEASED, bin, mn + (bin - 1) * w AS lo, mn + (bin - 1) * w + w AS hi, count(*) AS count
FROM b GROUP BY DECEASED, bin, mn, w
