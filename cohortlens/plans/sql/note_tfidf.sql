-- L2-normalised TF-IDF weights of vocabulary terms per distinct note.
WITH t AS (NOTE_TERMS),
v AS (NOTE_VOCABULARY),
n AS (SELECT CAST(count(DISTINCT note_id) AS DOUBLE) AS N FROM clinical_notes_clean),
r AS (SELECT t.note_id, t.term, t.count * (ln((1 + n.N) / (1 + v.df)) + 1) AS raw
      FROM t JOIN v USING (term), n)
SELECT note_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY note_id)) AS weight FROM r
