-- All cleaned note text of each patient in note_id order.
WITH d AS (SELECT DISTINCT ON (note_id) note_id, patient_id, transcription
           FROM clinical_notes_clean WHERE patient_id IS NOT NULL),
t AS (SELECT patient_id, count(*) AS notes, string_agg(transcription, ' ' ORDER BY note_id) AS text
      FROM d GROUP BY patient_id),
ids AS (SELECT DISTINCT Id FROM patients)
SELECT ids.Id, CAST(coalesce(t.notes, 0) AS BIGINT) AS notes, coalesce(t.text, '') AS text
FROM ids LEFT JOIN t ON ids.Id = t.patient_id
