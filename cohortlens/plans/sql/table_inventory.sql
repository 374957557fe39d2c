-- Row and column count of each source table.
WITH r AS (SELECT 'patients' AS table_name, count(*) AS rows FROM patients
           UNION ALL SELECT 'encounters', count(*) FROM encounters
           UNION ALL SELECT 'conditions', count(*) FROM conditions
           UNION ALL SELECT 'medications', count(*) FROM medications
           UNION ALL SELECT 'observations', count(*) FROM observations
           UNION ALL SELECT 'procedures', count(*) FROM procedures
           UNION ALL SELECT 'immunizations', count(*) FROM immunizations
           UNION ALL SELECT 'allergies', count(*) FROM allergies
           UNION ALL SELECT 'imaging_studies', count(*) FROM imaging_studies
           UNION ALL SELECT 'clinical_notes', count(*) FROM clinical_notes),
c AS (SELECT table_name, CAST(count(*) AS INTEGER) AS columns FROM information_schema.columns
      GROUP BY table_name)
SELECT r.table_name, r.rows, c.columns FROM r JOIN c USING (table_name)
