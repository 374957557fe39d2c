-- ROC points of age as a death score; collinear interior points dropped.
WITH a AS (SELECT CAST(floor(date_diff('day', BIRTHDATE, coalesce(DEATHDATE, DATE '2025-01-01')) / 365.0) AS DOUBLE) AS s,
                  CAST(DEATHDATE IS NOT NULL AS INTEGER) AS y
           FROM patients WHERE BIRTHDATE IS NOT NULL),
g AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM a GROUP BY s),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
c AS (SELECT s, sum(neg) OVER (ORDER BY s DESC) AS fp, sum(pos) OVER (ORDER BY s DESC) AS tp,
             row_number() OVER (ORDER BY s DESC) AS idx FROM g),
nb AS (SELECT idx, s AS threshold, fp, tp, lag(fp) OVER (ORDER BY idx) AS fp0, lag(tp) OVER (ORDER BY idx) AS tp0,
              lead(fp) OVER (ORDER BY idx) AS fp2, lead(tp) OVER (ORDER BY idx) AS tp2 FROM c),
k AS (SELECT idx, threshold, fp, tp FROM nb
      WHERE NOT (fp0 IS NOT NULL AND fp2 IS NOT NULL AND fp - fp0 = fp2 - fp AND tp - tp0 = tp2 - tp)
      UNION ALL SELECT 0, NULL, 0, 0)
SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS point, threshold,
       CASE WHEN N > 0 THEN fp / N ELSE 0 END AS fpr, CASE WHEN P > 0 THEN tp / P ELSE 0 END AS tpr
FROM k, t
