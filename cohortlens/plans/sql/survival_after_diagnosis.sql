-- Kaplan-Meier curves: every later patient of the condition is counted for each death.
WITH first AS (SELECT PATIENT, DESCRIPTION, CAST(min(TRY_STRPTIME(CASE WHEN regexp_matches(trim(START), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN substr(trim(START), 1, 10) END, '%Y-%m-%d')) AS DATE) AS start
               FROM conditions GROUP BY ALL),
p AS (SELECT DESCRIPTION, date_diff('day', start, coalesce(DEATHDATE, DATE '2025-01-01')) AS days,
             DEATHDATE IS NOT NULL AS died
      FROM first JOIN (SELECT DISTINCT Id, DEATHDATE FROM patients) ON Id = PATIENT WHERE start IS NOT NULL),
k AS (SELECT a.DESCRIPTION, a.days, (SELECT count(*) FROM p b WHERE b.DESCRIPTION = a.DESCRIPTION AND b.days >= a.days) AS at_risk,
             count(*) AS deaths
      FROM p a WHERE died AND days >= 0 GROUP BY a.DESCRIPTION, a.days)
SELECT DESCRIPTION, CAST(days AS INTEGER) AS days, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY DESCRIPTION ORDER BY days) AS survival
FROM k
