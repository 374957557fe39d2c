-- Mortality across 12 right-closed equal-width bins of condition count.
WITH s AS (SELECT CAST(min(CONDITION_COUNT) AS DOUBLE) AS mn, CAST(max(CONDITION_COUNT) AS DOUBLE) AS mx
           FROM patient_features),
b AS (
  SELECT mn, mx, DECEASED,
         CASE WHEN mx = mn THEN 1
              ELSE greatest(1, CAST(ceil((CONDITION_COUNT - mn) / ((mx - mn) / 12)) AS INTEGER)) END AS bin
  FROM patient_features, s WHERE CONDITION_COUNT IS NOT NULL),
g AS (SELECT bin, mn, mx, count(*) AS count, avg(DECEASED) AS mortality_rate FROM b GROUP BY bin, mn, mx)
SELECT bin,
       CASE WHEN bin = 1 THEN mn - 0.001 * (mx - mn) ELSE mn + (bin - 1) * ((mx - mn) / 12) END AS lo,
       mn + bin * ((mx - mn) / 12) AS hi,
       ((CASE WHEN bin = 1 THEN mn - 0.001 * (mx - mn) ELSE mn + (bin - 1) * ((mx - mn) / 12) END)
        + mn + bin * ((mx - mn) / 12)) / 2 AS mid,
       count, mortality_rate
FROM g
