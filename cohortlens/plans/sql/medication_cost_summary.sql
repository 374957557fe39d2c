-- Medication cost per prescription row.
SELECT count(*) AS rows, count(TOTALCOST) AS priced, avg(TOTALCOST) AS mean_cost,
       coalesce(sum(TOTALCOST), 0.0) AS total_cost
FROM medications
