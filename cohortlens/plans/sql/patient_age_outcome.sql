-- Age in whole 365-day years and the death label per patients row.
SELECT Id,
       CAST(floor(date_diff('day', BIRTHDATE, coalesce(DEATHDATE, DATE '2025-01-01')) / 365.0) AS INTEGER) AS AGE,
       CAST(DEATHDATE IS NOT NULL AS INTEGER) AS DECEASED
FROM patients
