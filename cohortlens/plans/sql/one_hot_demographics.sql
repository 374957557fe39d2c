-- Fixed race and ethnicity indicator columns per patients row.
SELECT Id,
       CAST(coalesce(RACE = 'asian', false) AS INTEGER) AS RACE_asian,
       CAST(coalesce(RACE = 'black', false) AS INTEGER) AS RACE_black,
       CAST(coalesce(RACE = 'hawaiian', false) AS INTEGER) AS RACE_hawaiian,
       CAST(coalesce(RACE = 'native', false) AS INTEGER) AS RACE_native,
       CAST(coalesce(RACE = 'other', false) AS INTEGER) AS RACE_other,
       CAST(coalesce(RACE = 'white', false) AS INTEGER) AS RACE_white,
       CAST(coalesce(ETHNICITY = 'hispanic', false) AS INTEGER) AS ETHNICITY_hispanic,
       CAST(coalesce(ETHNICITY = 'nonhispanic', false) AS INTEGER) AS ETHNICITY_nonhispanic
FROM patients
