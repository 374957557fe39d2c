-- Typed scoring requests, one per request id; the first failing rule gives the error.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM score_requests),
j AS (SELECT request_id, body, CASE WHEN body IS NULL OR trim(body) = '' THEN 0
                                     WHEN NOT json_valid(body) THEN 1
                                     WHEN json_type(body) <> 'OBJECT' THEN 2 ELSE 3 END AS state
      FROM r),
v AS (SELECT request_id, state, CASE WHEN state = 3 THEN body END AS b FROM j),
x AS (SELECT request_id, state,
             json_type(b, '$."age"') AS k_age, json_extract_string(b, '$."age"') AS s_age,
             json_type(b, '$."gender"') AS k_gender, json_extract_string(b, '$."gender"') AS s_gender,
             json_type(b, '$."race"') AS k_race, json_extract_string(b, '$."race"') AS s_race,
             json_type(b, '$."ethnicity"') AS k_ethnicity, json_extract_string(b, '$."ethnicity"') AS s_ethnicity,
             json_type(b, '$."icu_visits"') AS k_icu_visits, json_extract_string(b, '$."icu_visits"') AS s_icu_visits,
             json_type(b, '$."condition_count"') AS k_condition_count, json_extract_string(b, '$."condition_count"') AS s_condition_count,
             json_type(b, '$."medication_count"') AS k_medication_count, json_extract_string(b, '$."medication_count"') AS s_medication_count,
             json_type(b, '$."healthcare_expenses"') AS k_healthcare_expenses, json_extract_string(b, '$."healthcare_expenses"') AS s_healthcare_expenses,
             json_type(b, '$."income"') AS k_income, json_extract_string(b, '$."income"') AS s_income,
             json_type(b, '$."diastolic_bp"') AS k_diastolic_bp, json_extract_string(b, '$."diastolic_bp"') AS s_diastolic_bp,
             json_type(b, '$."heart_rate"') AS k_heart_rate, json_extract_string(b, '$."heart_rate"') AS s_heart_rate,
             json_type(b, '$."systolic_bp"') AS k_systolic_bp, json_extract_string(b, '$."systolic_bp"') AS s_systolic_bp,
             json_type(b, '$."body_mass_index"') AS k_body_mass_index, json_extract_string(b, '$."body_mass_index"') AS s_body_mass_index,
             json_type(b, '$."creatinine"') AS k_creatinine, json_extract_string(b, '$."creatinine"') AS s_creatinine,
             json_type(b, '$."glucose"') AS k_glucose, json_extract_string(b, '$."glucose"') AS s_glucose,
             json_type(b, '$."clinical_note"') AS k_clinical_note, json_extract_string(b, '$."clinical_note"') AS s_clinical_note
      FROM v),
e AS (SELECT *, CASE WHEN state < 3 THEN CASE state WHEN 0 THEN 'body: empty' WHEN 1 THEN 'body: not valid JSON' WHEN 2 THEN 'body: not a JSON object' END ELSE coalesce(
           CASE WHEN k_age IS NULL THEN 'age: missing' WHEN k_age = 'NULL' THEN 'age: null' WHEN (CASE WHEN (CASE WHEN k_age IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_age AS DOUBLE) = floor(TRY_CAST(s_age AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_age AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_age = 'VARCHAR' AND regexp_matches(s_age, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_age) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_age IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_age AS DOUBLE) = floor(TRY_CAST(s_age AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_age AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_age = 'VARCHAR' AND regexp_matches(s_age, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_age) AS DECIMAL(38, 0)) END) AS INTEGER) END) IS NULL THEN 'age: not an integer' END,
           CASE WHEN k_gender IS NULL THEN 'gender: missing' WHEN k_gender = 'NULL' THEN 'gender: null' WHEN (CASE WHEN (CASE WHEN k_gender IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_gender AS DOUBLE) = floor(TRY_CAST(s_gender AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_gender AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_gender = 'VARCHAR' AND regexp_matches(s_gender, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_gender) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_gender IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_gender AS DOUBLE) = floor(TRY_CAST(s_gender AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_gender AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_gender = 'VARCHAR' AND regexp_matches(s_gender, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_gender) AS DECIMAL(38, 0)) END) AS INTEGER) END) IS NULL THEN 'gender: not an integer' END,
           CASE WHEN k_race IS NULL THEN 'race: missing' WHEN k_race = 'NULL' THEN 'race: null' WHEN (CASE WHEN (CASE WHEN k_race IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_race AS DOUBLE) = floor(TRY_CAST(s_race AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_race AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_race = 'VARCHAR' AND regexp_matches(s_race, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_race) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_race IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_race AS DOUBLE) = floor(TRY_CAST(s_race AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_race AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_race = 'VARCHAR' AND regexp_matches(s_race, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_race) AS DECIMAL(38, 0)) END) AS INTEGER) END) IS NULL THEN 'race: not an integer' END,
           CASE WHEN k_ethnicity IS NULL THEN 'ethnicity: missing' WHEN k_ethnicity = 'NULL' THEN 'ethnicity: null' WHEN (CASE WHEN (CASE WHEN k_ethnicity IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_ethnicity AS DOUBLE) = floor(TRY_CAST(s_ethnicity AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_ethnicity AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_ethnicity = 'VARCHAR' AND regexp_matches(s_ethnicity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_ethnicity) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_ethnicity IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_ethnicity AS DOUBLE) = floor(TRY_CAST(s_ethnicity AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_ethnicity AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_ethnicity = 'VARCHAR' AND regexp_matches(s_ethnicity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_ethnicity) AS DECIMAL(38, 0)) END) AS INTEGER) END) IS NULL THEN 'ethnicity: not an integer' END,
           CASE WHEN k_icu_visits IS NULL THEN 'icu_visits: missing' WHEN k_icu_visits = 'NULL' THEN 'icu_visits: null' WHEN (CASE WHEN (CASE WHEN k_icu_visits IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_icu_visits AS DOUBLE) = floor(TRY_CAST(s_icu_visits AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_icu_visits AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_icu_visits = 'VARCHAR' AND regexp_matches(s_icu_visits, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_icu_visits) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_icu_visits IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_icu_visits AS DOUBLE) = floor(TRY_CAST(s_icu_visits AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_icu_visits AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_icu_visits = 'VARCHAR' AND regexp_matches(s_icu_visits, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_icu_visits) AS DECIMAL(38, 0)) END) AS INTEGER) END) IS NULL THEN 'icu_visits: not an integer' END,
           CASE WHEN k_condition_count IS NULL THEN 'condition_count: missing' WHEN k_condition_count = 'NULL' THEN 'condition_count: null' WHEN (CASE WHEN (CASE WHEN k_condition_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_condition_count AS DOUBLE) = floor(TRY_CAST(s_condition_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_condition_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_condition_count = 'VARCHAR' AND regexp_matches(s_condition_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_condition_count) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_condition_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_condition_count AS DOUBLE) = floor(TRY_CAST(s_condition_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_condition_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_condition_count = 'VARCHAR' AND regexp_matches(s_condition_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_condition_count) AS DECIMAL(38, 0)) END) AS INTEGER) END) IS NULL THEN 'condition_count: not an integer' END,
           CASE WHEN k_medication_count IS NULL THEN 'medication_count: missing' WHEN k_medication_count = 'NULL' THEN 'medication_count: null' WHEN (CASE WHEN (CASE WHEN k_medication_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_medication_count AS DOUBLE) = floor(TRY_CAST(s_medication_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_medication_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_medication_count = 'VARCHAR' AND regexp_matches(s_medication_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_medication_count) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_medication_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_medication_count AS DOUBLE) = floor(TRY_CAST(s_medication_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_medication_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_medication_count = 'VARCHAR' AND regexp_matches(s_medication_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_medication_count) AS DECIMAL(38, 0)) END) AS INTEGER) END) IS NULL THEN 'medication_count: not an integer' END,
           CASE WHEN k_healthcare_expenses IS NULL THEN 'healthcare_expenses: missing' WHEN k_healthcare_expenses = 'NULL' THEN 'healthcare_expenses: null' WHEN (CASE WHEN k_healthcare_expenses IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_healthcare_expenses AS DOUBLE) WHEN k_healthcare_expenses = 'VARCHAR' AND regexp_matches(s_healthcare_expenses, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_healthcare_expenses, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'healthcare_expenses: not a number' END,
           CASE WHEN k_income IS NULL THEN 'income: missing' WHEN k_income = 'NULL' THEN 'income: null' WHEN (CASE WHEN k_income IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_income AS DOUBLE) WHEN k_income = 'VARCHAR' AND regexp_matches(s_income, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_income, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'income: not a number' END,
           CASE WHEN k_diastolic_bp IS NULL THEN 'diastolic_bp: missing' WHEN k_diastolic_bp = 'NULL' THEN 'diastolic_bp: null' WHEN (CASE WHEN k_diastolic_bp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_diastolic_bp AS DOUBLE) WHEN k_diastolic_bp = 'VARCHAR' AND regexp_matches(s_diastolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_diastolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'diastolic_bp: not a number' END,
           CASE WHEN k_heart_rate IS NULL THEN 'heart_rate: missing' WHEN k_heart_rate = 'NULL' THEN 'heart_rate: null' WHEN (CASE WHEN k_heart_rate IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_heart_rate AS DOUBLE) WHEN k_heart_rate = 'VARCHAR' AND regexp_matches(s_heart_rate, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_heart_rate, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'heart_rate: not a number' END,
           CASE WHEN k_systolic_bp IS NULL THEN 'systolic_bp: missing' WHEN k_systolic_bp = 'NULL' THEN 'systolic_bp: null' WHEN (CASE WHEN k_systolic_bp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_systolic_bp AS DOUBLE) WHEN k_systolic_bp = 'VARCHAR' AND regexp_matches(s_systolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_systolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'systolic_bp: not a number' END,
           CASE WHEN k_body_mass_index IS NOT NULL THEN CASE WHEN k_body_mass_index IS NULL THEN 'body_mass_index: missing' WHEN k_body_mass_index = 'NULL' THEN 'body_mass_index: null' WHEN (CASE WHEN k_body_mass_index IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_body_mass_index AS DOUBLE) WHEN k_body_mass_index = 'VARCHAR' AND regexp_matches(s_body_mass_index, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_body_mass_index, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'body_mass_index: not a number' END END,
           CASE WHEN k_creatinine IS NOT NULL THEN CASE WHEN k_creatinine IS NULL THEN 'creatinine: missing' WHEN k_creatinine = 'NULL' THEN 'creatinine: null' WHEN (CASE WHEN k_creatinine IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_creatinine AS DOUBLE) WHEN k_creatinine = 'VARCHAR' AND regexp_matches(s_creatinine, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_creatinine, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'creatinine: not a number' END END,
           CASE WHEN k_glucose IS NOT NULL THEN CASE WHEN k_glucose IS NULL THEN 'glucose: missing' WHEN k_glucose = 'NULL' THEN 'glucose: null' WHEN (CASE WHEN k_glucose IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_glucose AS DOUBLE) WHEN k_glucose = 'VARCHAR' AND regexp_matches(s_glucose, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_glucose, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL THEN 'glucose: not a number' END END,
           CASE WHEN k_clinical_note IS NOT NULL AND k_clinical_note <> 'VARCHAR' THEN 'clinical_note: not a string' END) END AS error
      FROM x)
SELECT request_id,
       error IS NULL AS valid,
       error,
       CASE WHEN error IS NULL THEN CASE WHEN (CASE WHEN k_age IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_age AS DOUBLE) = floor(TRY_CAST(s_age AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_age AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_age = 'VARCHAR' AND regexp_matches(s_age, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_age) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_age IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_age AS DOUBLE) = floor(TRY_CAST(s_age AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_age AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_age = 'VARCHAR' AND regexp_matches(s_age, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_age) AS DECIMAL(38, 0)) END) AS INTEGER) END END AS AGE,
       CASE WHEN error IS NULL THEN CASE WHEN (CASE WHEN k_gender IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_gender AS DOUBLE) = floor(TRY_CAST(s_gender AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_gender AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_gender = 'VARCHAR' AND regexp_matches(s_gender, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_gender) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_gender IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_gender AS DOUBLE) = floor(TRY_CAST(s_gender AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_gender AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_gender = 'VARCHAR' AND regexp_matches(s_gender, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_gender) AS DECIMAL(38, 0)) END) AS INTEGER) END END AS GENDER,
       CASE WHEN error IS NULL THEN CASE WHEN (CASE WHEN k_race IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_race AS DOUBLE) = floor(TRY_CAST(s_race AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_race AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_race = 'VARCHAR' AND regexp_matches(s_race, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_race) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_race IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_race AS DOUBLE) = floor(TRY_CAST(s_race AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_race AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_race = 'VARCHAR' AND regexp_matches(s_race, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_race) AS DECIMAL(38, 0)) END) AS INTEGER) END END AS RACE,
       CASE WHEN error IS NULL THEN CASE WHEN (CASE WHEN k_ethnicity IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_ethnicity AS DOUBLE) = floor(TRY_CAST(s_ethnicity AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_ethnicity AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_ethnicity = 'VARCHAR' AND regexp_matches(s_ethnicity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_ethnicity) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_ethnicity IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_ethnicity AS DOUBLE) = floor(TRY_CAST(s_ethnicity AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_ethnicity AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_ethnicity = 'VARCHAR' AND regexp_matches(s_ethnicity, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_ethnicity) AS DECIMAL(38, 0)) END) AS INTEGER) END END AS ETHNICITY,
       CASE WHEN error IS NULL THEN CASE WHEN k_healthcare_expenses IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_healthcare_expenses AS DOUBLE) WHEN k_healthcare_expenses = 'VARCHAR' AND regexp_matches(s_healthcare_expenses, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_healthcare_expenses, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END AS HEALTHCARE_EXPENSES,
       CASE WHEN error IS NULL THEN CASE WHEN k_income IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_income AS DOUBLE) WHEN k_income = 'VARCHAR' AND regexp_matches(s_income, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_income, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END AS INCOME,
       CASE WHEN error IS NULL THEN CASE WHEN (CASE WHEN k_icu_visits IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_icu_visits AS DOUBLE) = floor(TRY_CAST(s_icu_visits AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_icu_visits AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_icu_visits = 'VARCHAR' AND regexp_matches(s_icu_visits, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_icu_visits) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_icu_visits IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_icu_visits AS DOUBLE) = floor(TRY_CAST(s_icu_visits AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_icu_visits AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_icu_visits = 'VARCHAR' AND regexp_matches(s_icu_visits, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_icu_visits) AS DECIMAL(38, 0)) END) AS INTEGER) END END AS ICU_VISITS,
       CASE WHEN error IS NULL THEN CASE WHEN (CASE WHEN k_condition_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_condition_count AS DOUBLE) = floor(TRY_CAST(s_condition_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_condition_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_condition_count = 'VARCHAR' AND regexp_matches(s_condition_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_condition_count) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_condition_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_condition_count AS DOUBLE) = floor(TRY_CAST(s_condition_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_condition_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_condition_count = 'VARCHAR' AND regexp_matches(s_condition_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_condition_count) AS DECIMAL(38, 0)) END) AS INTEGER) END END AS CONDITION_COUNT,
       CASE WHEN error IS NULL THEN CASE WHEN (CASE WHEN k_medication_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_medication_count AS DOUBLE) = floor(TRY_CAST(s_medication_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_medication_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_medication_count = 'VARCHAR' AND regexp_matches(s_medication_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_medication_count) AS DECIMAL(38, 0)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN k_medication_count IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_medication_count AS DOUBLE) = floor(TRY_CAST(s_medication_count AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_medication_count AS DOUBLE) AS DECIMAL(38, 0)) WHEN k_medication_count = 'VARCHAR' AND regexp_matches(s_medication_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(s_medication_count) AS DECIMAL(38, 0)) END) AS INTEGER) END END AS MEDICATION_COUNT,
       CASE WHEN error IS NULL THEN CASE WHEN k_diastolic_bp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_diastolic_bp AS DOUBLE) WHEN k_diastolic_bp = 'VARCHAR' AND regexp_matches(s_diastolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_diastolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END AS DIASTOLIC_BLOOD_PRESSURE,
       CASE WHEN error IS NULL THEN CASE WHEN k_heart_rate IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_heart_rate AS DOUBLE) WHEN k_heart_rate = 'VARCHAR' AND regexp_matches(s_heart_rate, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_heart_rate, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END AS HEART_RATE,
       CASE WHEN error IS NULL THEN CASE WHEN k_systolic_bp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_systolic_bp AS DOUBLE) WHEN k_systolic_bp = 'VARCHAR' AND regexp_matches(s_systolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_systolic_bp, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END AS SYSTOLIC_BLOOD_PRESSURE,
       CASE WHEN error IS NULL THEN CASE WHEN k_body_mass_index IS NULL THEN 27.0 ELSE CASE WHEN k_body_mass_index IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_body_mass_index AS DOUBLE) WHEN k_body_mass_index = 'VARCHAR' AND regexp_matches(s_body_mass_index, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_body_mass_index, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END END AS BODY_MASS_INDEX,
       CASE WHEN error IS NULL THEN CASE WHEN k_creatinine IS NULL THEN 1.0 ELSE CASE WHEN k_creatinine IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_creatinine AS DOUBLE) WHEN k_creatinine = 'VARCHAR' AND regexp_matches(s_creatinine, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_creatinine, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END END AS CREATININE,
       CASE WHEN error IS NULL THEN CASE WHEN k_glucose IS NULL THEN 100.0 ELSE CASE WHEN k_glucose IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_glucose AS DOUBLE) WHEN k_glucose = 'VARCHAR' AND regexp_matches(s_glucose, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN TRY_CAST(regexp_extract(s_glucose, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END END END AS GLUCOSE,
       CASE WHEN error IS NULL THEN CASE WHEN k_clinical_note IS NULL THEN '' ELSE s_clinical_note END END AS clinical_note
FROM e
