-- Immunizations given and their cost.
SELECT count(*) AS administered, avg(BASE_COST) AS mean_cost, coalesce(sum(BASE_COST), 0.0) AS total_cost
FROM immunizations
