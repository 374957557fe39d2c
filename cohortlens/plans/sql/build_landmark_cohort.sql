-- Each landmark looks back over all earlier events by itself.
WITH l AS (SELECT make_date(y, 1, 1) AS landmark, y FROM range(2001, 2025) t(y)),
p AS (SELECT * FROM (SELECT DISTINCT ON (Id) * FROM patients), l
      WHERE BIRTHDATE <= landmark AND (DEATHDATE IS NULL OR DEATHDATE >= landmark)),
e AS (SELECT p.Id, landmark, count(*) AS n FROM p JOIN encounters ON p.Id = PATIENT
      WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND CAST(START AS DATE) < landmark GROUP BY ALL),
cs AS (SELECT PATIENT, TRY_STRPTIME(CASE WHEN regexp_matches(trim(START), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$') THEN substr(trim(START), 1, 10) END, '%Y-%m-%d') AS s FROM conditions),
c AS (SELECT Id, landmark, count(*) AS n FROM p JOIN cs ON Id = PATIENT WHERE s < landmark GROUP BY ALL),
m AS (SELECT Id, landmark, count(*) AS n FROM p JOIN medications ON Id = PATIENT WHERE CAST(START AS DATE) < landmark GROUP BY ALL),
v AS (SELECT PATIENT, DESCRIPTION, DATE AS d, CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS x
      FROM observations),
o AS (SELECT Id, landmark, avg(x) FILTER (DESCRIPTION = 'Diastolic Blood Pressure') AS dia, avg(x) FILTER (DESCRIPTION = 'Heart rate') AS hr,
             avg(x) FILTER (DESCRIPTION = 'Systolic Blood Pressure') AS sys
      FROM p JOIN v ON Id = PATIENT WHERE d < landmark GROUP BY ALL)
SELECT Id, landmark, CAST(floor(date_diff('day', BIRTHDATE, landmark) / 365.0) AS INTEGER) AS AGE,
       CASE GENDER WHEN 'F' THEN 1 ELSE 0 END AS GENDER, RACE, ETHNICITY, coalesce(e.n, 0) AS ICU_VISITS,
       coalesce(c.n, 0) AS CONDITION_COUNT, coalesce(m.n, 0) AS MEDICATION_COUNT, dia AS DIASTOLIC_BLOOD_PRESSURE,
       hr AS HEART_RATE, sys AS SYSTOLIC_BLOOD_PRESSURE, CAST(coalesce(year(DEATHDATE) = y, false) AS INTEGER) AS DIED
FROM p LEFT JOIN e USING (Id, landmark) LEFT JOIN c USING (Id, landmark) LEFT JOIN m USING (Id, landmark) LEFT JOIN o USING (Id, landmark)
