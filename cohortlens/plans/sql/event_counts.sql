-- Condition and medication rows per patient as stored.
SELECT PATIENT, CAST(sum(c) AS BIGINT) AS CONDITION_COUNT, CAST(sum(m) AS BIGINT) AS MEDICATION_COUNT
FROM (SELECT PATIENT, 1 AS c, 0 AS m FROM conditions
      UNION ALL SELECT PATIENT, 0, 1 FROM medications)
WHERE PATIENT IS NOT NULL
GROUP BY PATIENT
