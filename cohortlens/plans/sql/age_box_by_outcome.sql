-- Box-plot statistics of age per outcome.
WITH q AS (
  SELECT DECEASED, quantile_cont(AGE, 0.25) AS q1, quantile_cont(AGE, 0.5) AS median,
         quantile_cont(AGE, 0.75) AS q3
  FROM patient_features WHERE AGE IS NOT NULL GROUP BY DECEASED),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT p.DECEASED, count(*) AS n, f.q1, f.median, f.q3,
       CAST(min(CASE WHEN AGE >= lf THEN AGE END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN AGE <= uf THEN AGE END) AS DOUBLE) AS upper_whisker,
       avg(AGE) AS mean, stddev_samp(AGE) AS std,
       count(*) FILTER (WHERE AGE < lf OR AGE > uf) AS outliers
FROM patient_features p JOIN f USING (DECEASED)
WHERE AGE IS NOT NULL
GROUP BY p.DECEASED, f.q1, f.median, f.q3
