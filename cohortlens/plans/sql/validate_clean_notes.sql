-- Data-quality findings of the cleaned notes.
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE transcription IS NULL) AS nulls,
                  count(*) FILTER (WHERE text_length IS NULL OR text_length <= 100) AS short
           FROM clinical_notes_clean)
SELECT 'non_empty' AS "check", '-' AS "column", 'fatal' AS severity,
       CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, n > 0 AS passed FROM c
UNION ALL SELECT 'not_null', 'transcription', 'error', nulls, nulls = 0 FROM c
UNION ALL SELECT 'min_length', 'text_length', 'warning', short, short = 0 FROM c
