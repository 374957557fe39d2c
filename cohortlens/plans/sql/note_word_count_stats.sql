-- Words per cleaned note: count, mean, sample deviation, min, quartiles, max.
WITH w AS (SELECT CAST(len(regexp_extract_all(transcription, '[^\s]+')) AS BIGINT) AS words
           FROM clinical_notes_clean)
SELECT count(*) AS count, avg(words) AS mean, stddev_samp(words) AS std, min(words) AS min,
       quantile_cont(words, 0.25) AS p25, quantile_cont(words, 0.5) AS p50,
       quantile_cont(words, 0.75) AS p75, max(words) AS max
FROM w
