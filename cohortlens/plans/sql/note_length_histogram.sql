-- Cleaned note lengths in 30 equal-width bins.
WITH v AS (SELECT CAST(text_length AS DOUBLE) AS x FROM clinical_notes_clean),
s AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
b AS (SELECT mn, (mx - mn) / 30 AS w,
             CASE WHEN mx = mn THEN 1 ELSE least(30, CAST(floor((x - mn) / ((mx - mn) / 30)) AS INTEGER) + 1) END AS bin
      FROM v, s)
SELECT bin, mn + (bin - 1) * w AS lo, mn + (bin - 1) * w + w AS hi, count(*) AS count
FROM b GROUP BY bin, mn, w
