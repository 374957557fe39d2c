-- Vocabulary: terms in at least two notes, the 5,000 with the largest counts, indexed in term order.
WITH t AS (NOTE_TERMS),
s AS (SELECT term, count(*) AS df, sum(count) AS total FROM t GROUP BY term),
k AS (SELECT * FROM s WHERE df >= 2 ORDER BY total DESC, term COLLATE "C" LIMIT 5000)
SELECT term, df, CAST(total AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS index
FROM k
