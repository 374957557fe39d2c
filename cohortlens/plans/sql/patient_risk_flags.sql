-- Risk drivers per distinct patient, in display order.
WITH f AS (SELECT DISTINCT ON (Id) * FROM patient_features),
l AS (SELECT Id, 1 AS o, 'Age > 75' AS flag FROM f WHERE AGE > 75
      UNION ALL SELECT Id, 2, 'ICU Visits' FROM f WHERE ICU_VISITS > 0
      UNION ALL SELECT Id, 3, 'High Condition Count' FROM f WHERE CONDITION_COUNT > 5
      UNION ALL SELECT Id, 4, 'Low Income' FROM f WHERE INCOME < 30000
      UNION ALL SELECT Id, 5, 'Hypertension' FROM f WHERE SYSTOLIC_BLOOD_PRESSURE > 160
      UNION ALL SELECT Id, 6, 'High Medication Load' FROM f WHERE MEDICATION_COUNT > 8),
a AS (SELECT * FROM l
      UNION ALL SELECT Id, 7, 'No major risk flags' FROM f WHERE Id NOT IN (SELECT Id FROM l))
SELECT Id, CAST(row_number() OVER (PARTITION BY Id ORDER BY o) AS INTEGER) AS position, flag FROM a
