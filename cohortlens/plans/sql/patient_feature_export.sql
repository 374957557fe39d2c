-- The first 5,000 feature rows in Id order, ranked.
SELECT CAST(row_number() OVER (ORDER BY Id COLLATE "C") AS INTEGER) AS rank, *
FROM patient_features
ORDER BY Id COLLATE "C"
LIMIT 5000
