-- Cleaned notes longer than 100 characters.
WITH c AS (
  SELECT note_id, patient_id, description, medical_specialty, sample_name,
         trim(regexp_replace(lower(transcription), '[\s\x{85}\pZ\x{1c}-\x{1f}]+', ' ', 'g')) AS transcription,
         keywords
  FROM clinical_notes WHERE transcription IS NOT NULL)
SELECT *, CAST(length(transcription) AS INTEGER) AS text_length FROM c WHERE length(transcription) > 100
