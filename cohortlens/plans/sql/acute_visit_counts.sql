-- Emergency and inpatient encounter rows per patient, exact class match.
SELECT PATIENT, count(*) AS ICU_VISITS
FROM encounters
WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') AND PATIENT IS NOT NULL
GROUP BY PATIENT
