-- The i-th cleaned note (by note_id) paired with the i-th patients row (by Id).
WITH n AS (SELECT note_id, row_number() OVER (ORDER BY note_id) AS position FROM clinical_notes_clean),
p AS (SELECT Id, CAST(DEATHDATE IS NOT NULL AS INTEGER) AS DECEASED,
             row_number() OVER (ORDER BY Id COLLATE "C") AS position FROM patients)
SELECT CAST(n.position AS BIGINT) AS position, n.note_id, p.Id, p.DECEASED
FROM n JOIN p USING (position)
