-- The 15 most frequent ENCOUNTERCLASS values of encounters by row count, ties by value.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ENCOUNTERCLASS COLLATE "C" ASC) AS INTEGER) AS rank,
       ENCOUNTERCLASS, count(*) AS count
FROM encounters WHERE ENCOUNTERCLASS IS NOT NULL
GROUP BY ENCOUNTERCLASS
ORDER BY count DESC, ENCOUNTERCLASS COLLATE "C" ASC
LIMIT 15
