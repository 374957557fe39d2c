-- Whole-word occurrences of the clinical keywords over the cleaned notes.
WITH k AS (SELECT unnest(['diabetes', 'hypertension', 'sepsis', 'cancer', 'pneumonia', 'cardiac',
                          'stroke', 'infection', 'failure', 'chronic', 'acute', 'pain', 'fever',
                          'surgery', 'medication']) AS keyword),
t AS (SELECT unnest(regexp_extract_all(lower(transcription), '[\p{L}\p{N}_]+')) AS token
      FROM clinical_notes_clean),
c AS (SELECT token AS keyword, count(*) AS n FROM t GROUP BY token)
SELECT k.keyword, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM k LEFT JOIN c USING (keyword)
