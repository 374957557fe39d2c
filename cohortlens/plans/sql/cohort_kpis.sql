-- Headline cohort numbers over the feature rows.
SELECT count(*) AS total, CAST(sum(DECEASED) AS BIGINT) AS deceased,
       count(*) - CAST(sum(DECEASED) AS BIGINT) AS alive,
       sum(DECEASED) / count(*) AS mortality_rate,
       (count(*) - sum(DECEASED)) / count(*) AS survival_rate,
       avg(AGE) AS mean_age, avg(CONDITION_COUNT) AS mean_conditions,
       avg(MEDICATION_COUNT) AS mean_medications
FROM patient_features
