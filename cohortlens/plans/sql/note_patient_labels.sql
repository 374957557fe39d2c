-- Each cleaned note with its patient's death label.
SELECT n.note_id, p.Id, n.transcription, CAST(p.DEATHDATE IS NOT NULL AS INTEGER) AS DECEASED
FROM clinical_notes_clean n JOIN patients p ON n.patient_id = p.Id
