-- The 15 most frequent DESCRIPTION values of allergies by row count, ties by value.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, DESCRIPTION COLLATE "C" ASC) AS INTEGER) AS rank,
       DESCRIPTION, count(*) AS count
FROM allergies WHERE DESCRIPTION IS NOT NULL
GROUP BY DESCRIPTION
ORDER BY count DESC, DESCRIPTION COLLATE "C" ASC
LIMIT 15
