-- Both tables' data-quality findings with a table column.
SELECT 'patient_features' AS "table", * FROM (VALIDATE_FEATURE_TABLE)
UNION ALL SELECT 'clinical_notes', * FROM (VALIDATE_CLEAN_NOTES)
