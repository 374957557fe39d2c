-- Distribution statistics of the five most frequent numeric observation types.
WITH n AS (
  SELECT DESCRIPTION,
         TRY_CAST(regexp_extract(VALUE, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS value
  FROM observations
  WHERE regexp_matches(VALUE, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
    AND DESCRIPTION IS NOT NULL),
c AS (SELECT DESCRIPTION, count(*) AS n FROM n GROUP BY DESCRIPTION),
t AS (SELECT DESCRIPTION, n, CAST(row_number() OVER (ORDER BY n DESC, DESCRIPTION COLLATE "C") AS INTEGER) AS rank
      FROM c ORDER BY n DESC, DESCRIPTION COLLATE "C" LIMIT 5)
SELECT t.DESCRIPTION, t.rank, t.n, avg(value) AS mean, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM t JOIN n USING (DESCRIPTION)
WHERE t.n > 10
GROUP BY t.DESCRIPTION, t.rank, t.n
