-- Status of every patient on the day the record ends.
WITH p AS (SELECT DISTINCT Id, coalesce(DEATHDATE, DATE '2025-01-01') AS e FROM patients),
enc AS (SELECT p.Id, max(CAST(START AS DATE)) AS seen FROM encounters JOIN p ON p.Id = PATIENT WHERE CAST(START AS DATE) <= e GROUP BY p.Id),
c AS (SELECT PATIENT, CODE, CAST(TRY_STRPTIME(CASE WHEN regexp_matches(trim(START), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN substr(trim(START), 1, 10) END, '%Y-%m-%d') AS DATE) AS s,
             CAST(TRY_STRPTIME(CASE WHEN regexp_matches(trim(STOP), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN substr(trim(STOP), 1, 10) END, '%Y-%m-%d') AS DATE) AS t FROM conditions),
cond AS (SELECT Id, count(DISTINCT CODE) AS n FROM c JOIN p ON Id = PATIENT WHERE s <= e AND (t IS NULL OR t > e) GROUP BY Id),
med AS (SELECT Id, count(DISTINCT CODE) AS n FROM medications JOIN p ON Id = PATIENT
        WHERE CAST(START AS DATE) <= e AND (STOP IS NULL OR CAST(STOP AS DATE) > e) GROUP BY Id),
v AS (SELECT Id, DESCRIPTION, DATE AS d, CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS x
      FROM observations JOIN p ON Id = PATIENT WHERE CAST(DATE AS DATE) <= e),
r AS (SELECT *, row_number() OVER (PARTITION BY Id, DESCRIPTION ORDER BY d DESC, x DESC) AS k FROM v WHERE x IS NOT NULL),
o AS (SELECT Id, max(x) FILTER (DESCRIPTION = 'Diastolic Blood Pressure') AS dia, max(x) FILTER (DESCRIPTION = 'Heart rate') AS hr,
             max(x) FILTER (DESCRIPTION = 'Systolic Blood Pressure') AS sys FROM r WHERE k = 1 GROUP BY Id)
SELECT p.Id, CAST(date_diff('day', seen, e) AS INTEGER) AS DAYS_SINCE_ENCOUNTER, coalesce(cond.n, 0) AS ACTIVE_CONDITIONS,
       coalesce(med.n, 0) AS ACTIVE_MEDICATIONS, dia AS DIASTOLIC_BLOOD_PRESSURE, hr AS HEART_RATE, sys AS SYSTOLIC_BLOOD_PRESSURE
FROM p LEFT JOIN enc USING (Id) LEFT JOIN cond USING (Id) LEFT JOIN med USING (Id) LEFT JOIN o USING (Id)
