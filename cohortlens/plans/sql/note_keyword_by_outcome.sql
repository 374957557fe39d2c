-- Clinical keyword counts in notes linked to a patient, per death label.
WITH k AS (SELECT unnest(['diabetes', 'hypertension', 'sepsis', 'cancer', 'pneumonia', 'cardiac',
                          'stroke', 'infection', 'failure', 'chronic', 'acute', 'pain', 'fever',
                          'surgery', 'medication']) AS keyword),
l AS (SELECT n.transcription, CAST(p.DEATHDATE IS NOT NULL AS INTEGER) AS DECEASED
      FROM clinical_notes_clean n JOIN patients p ON n.patient_id = p.Id),
g AS (SELECT DISTINCT DECEASED FROM l),
t AS (SELECT DECEASED, unnest(regexp_extract_all(lower(transcription), '[\p{L}\p{N}_]+')) AS token FROM l),
c AS (SELECT token AS keyword, DECEASED, count(*) AS n FROM t GROUP BY 1, 2)
SELECT k.keyword, g.DECEASED, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM k CROSS JOIN g LEFT JOIN c ON c.keyword = k.keyword AND c.DECEASED = g.DECEASED
