-- The 15 most frequent MODALITY_DESCRIPTION values of imaging_studies by row count, ties by value.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, MODALITY_DESCRIPTION COLLATE "C" ASC) AS INTEGER) AS rank,
       MODALITY_DESCRIPTION, count(*) AS count
FROM imaging_studies WHERE MODALITY_DESCRIPTION IS NOT NULL
GROUP BY MODALITY_DESCRIPTION
ORDER BY count DESC, MODALITY_DESCRIPTION COLLATE "C" ASC
LIMIT 15
