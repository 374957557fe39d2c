-- Diagnoses per start year; START must be a real ISO date, optionally with a time.
WITH t AS (SELECT trim(START) AS s FROM conditions),
d AS (SELECT TRY_STRPTIME(substr(s, 1, 10), '%Y-%m-%d') AS ts FROM t
      WHERE regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$'))
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS count FROM d WHERE ts IS NOT NULL GROUP BY 1
