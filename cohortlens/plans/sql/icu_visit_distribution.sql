-- Patients per number of acute visits.
SELECT ICU_VISITS, count(*) AS patients, count(*) / (SELECT count(*) FROM patient_features) AS share
FROM patient_features GROUP BY ICU_VISITS
