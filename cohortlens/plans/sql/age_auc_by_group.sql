-- AUC of age within each race group, with the best-worst gap and its band.
WITH a AS (SELECT RACE AS grp,
                  CAST(floor(date_diff('day', BIRTHDATE, coalesce(DEATHDATE, DATE '2025-01-01')) / 365.0) AS DOUBLE) AS s,
                  CAST(DEATHDATE IS NOT NULL AS INTEGER) AS y
           FROM patients WHERE RACE IS NOT NULL),
g AS (SELECT grp, s, sum(y) AS pos, sum(1 - y) AS neg FROM a WHERE s IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(neg) OVER (PARTITION BY grp ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
      FROM g),
u AS (SELECT grp, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
      FROM r GROUP BY grp),
b AS (SELECT grp AS best_group, auc AS best_auc FROM u WHERE auc IS NOT NULL
      ORDER BY auc DESC, grp COLLATE "C" LIMIT 1),
w AS (SELECT grp AS worst_group, auc AS worst_auc FROM u WHERE auc IS NOT NULL
      ORDER BY auc ASC, grp COLLATE "C" LIMIT 1)
SELECT u.grp AS "group", n, positives, auc, best_group, worst_group, best_auc - worst_auc AS gap,
       CASE WHEN best_auc - worst_auc < 0.05 THEN 'low'
            WHEN best_auc - worst_auc < 0.15 THEN 'moderate' ELSE 'high' END AS band
FROM u, b, w
