-- Feature table: one row per patients row, medians filled, diastolic clamped.
WITH base AS (
  SELECT Id,
         CAST(floor(date_diff('day', BIRTHDATE, coalesce(DEATHDATE, DATE '2025-01-01')) / 365.0) AS INTEGER) AS AGE,
         GENDER, RACE, ETHNICITY, HEALTHCARE_EXPENSES, INCOME,
         CAST(DEATHDATE IS NOT NULL AS INTEGER) AS DECEASED
  FROM patients),
icu AS (SELECT PATIENT, count(*) AS n FROM encounters
        WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency') GROUP BY PATIENT),
cond AS (SELECT PATIENT, count(*) AS n FROM conditions GROUP BY PATIENT),
med AS (SELECT PATIENT, count(*) AS n FROM medications GROUP BY PATIENT),
obs AS (
  SELECT PATIENT,
         avg(CASE WHEN DESCRIPTION = 'Diastolic Blood Pressure' THEN v END) AS DIASTOLIC_BLOOD_PRESSURE,
         avg(CASE WHEN DESCRIPTION = 'Heart rate' THEN v END) AS HEART_RATE,
         avg(CASE WHEN DESCRIPTION = 'Systolic Blood Pressure' THEN v END) AS SYSTOLIC_BLOOD_PRESSURE
  FROM (SELECT PATIENT, DESCRIPTION,
               CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                    THEN TRY_CAST(regexp_extract(VALUE, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS v
        FROM observations
        WHERE DESCRIPTION IN ('Diastolic Blood Pressure', 'Heart rate', 'Systolic Blood Pressure'))
  GROUP BY PATIENT),
j AS (
  SELECT b.*, coalesce(icu.n, 0) AS ICU_VISITS, coalesce(cond.n, 0) AS CONDITION_COUNT,
         coalesce(med.n, 0) AS MEDICATION_COUNT, obs.DIASTOLIC_BLOOD_PRESSURE, obs.HEART_RATE,
         obs.SYSTOLIC_BLOOD_PRESSURE
  FROM base b
  LEFT JOIN icu ON b.Id = icu.PATIENT
  LEFT JOIN cond ON b.Id = cond.PATIENT
  LEFT JOIN med ON b.Id = med.PATIENT
  LEFT JOIN obs ON b.Id = obs.PATIENT),
m AS (
  SELECT median(AGE) AS m_age, median(HEALTHCARE_EXPENSES) AS m_exp, median(INCOME) AS m_inc,
         median(DIASTOLIC_BLOOD_PRESSURE) AS m_dia, median(HEART_RATE) AS m_hr,
         median(SYSTOLIC_BLOOD_PRESSURE) AS m_sys
  FROM j),
filled AS (
  SELECT Id, CAST(coalesce(AGE, floor(m_age)) AS INTEGER) AS AGE, GENDER, RACE, ETHNICITY,
         coalesce(HEALTHCARE_EXPENSES, m_exp) AS HEALTHCARE_EXPENSES, coalesce(INCOME, m_inc) AS INCOME,
         DECEASED, CAST(ICU_VISITS AS BIGINT) AS ICU_VISITS,
         CAST(CONDITION_COUNT AS BIGINT) AS CONDITION_COUNT,
         CAST(MEDICATION_COUNT AS BIGINT) AS MEDICATION_COUNT,
         coalesce(DIASTOLIC_BLOOD_PRESSURE, m_dia) AS DIASTOLIC_BLOOD_PRESSURE,
         coalesce(HEART_RATE, m_hr) AS HEART_RATE,
         coalesce(SYSTOLIC_BLOOD_PRESSURE, m_sys) AS SYSTOLIC_BLOOD_PRESSURE
  FROM j CROSS JOIN m)
SELECT Id, AGE,
       CASE GENDER WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 0 END AS GENDER,
       RACE, ETHNICITY, HEALTHCARE_EXPENSES, INCOME, DECEASED, ICU_VISITS, CONDITION_COUNT,
       MEDICATION_COUNT,
       CASE WHEN DIASTOLIC_BLOOD_PRESSURE < 40 THEN 40.0
            WHEN DIASTOLIC_BLOOD_PRESSURE > 150 THEN 150.0
            ELSE DIASTOLIC_BLOOD_PRESSURE END AS DIASTOLIC_BLOOD_PRESSURE,
       HEART_RATE, SYSTOLIC_BLOOD_PRESSURE
FROM filled
