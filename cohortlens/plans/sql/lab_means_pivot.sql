-- Mean numeric value per patient of the six key labs.
SELECT PATIENT,
       avg(CASE WHEN DESCRIPTION = 'Body Mass Index' THEN v END) AS BODY_MASS_INDEX,
       avg(CASE WHEN DESCRIPTION = 'Creatinine' THEN v END) AS CREATININE,
       avg(CASE WHEN DESCRIPTION = 'Diastolic Blood Pressure' THEN v END) AS DIASTOLIC_BLOOD_PRESSURE,
       avg(CASE WHEN DESCRIPTION = 'Glucose' THEN v END) AS GLUCOSE,
       avg(CASE WHEN DESCRIPTION = 'Heart rate' THEN v END) AS HEART_RATE,
       avg(CASE WHEN DESCRIPTION = 'Systolic Blood Pressure' THEN v END) AS SYSTOLIC_BLOOD_PRESSURE
FROM (SELECT PATIENT, DESCRIPTION,
             CASE WHEN regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                  THEN TRY_CAST(regexp_extract(VALUE, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS v
      FROM observations
      WHERE DESCRIPTION IN ('Body Mass Index', 'Creatinine', 'Diastolic Blood Pressure', 'Glucose',
                            'Heart rate', 'Systolic Blood Pressure'))
GROUP BY PATIENT
