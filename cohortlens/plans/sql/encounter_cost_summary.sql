-- Mean, median and total claim cost per encounter.
SELECT count(*) AS rows, count(TOTAL_CLAIM_COST) AS priced, avg(TOTAL_CLAIM_COST) AS mean_cost,
       quantile_cont(TOTAL_CLAIM_COST, 0.5) AS median_cost,
       coalesce(sum(TOTAL_CLAIM_COST), 0.0) AS total_cost
FROM encounters
