-- Claim cost capped at its 0.99 quantile, in 60 equal-width bins.
WITH raw AS (SELECT TOTAL_CLAIM_COST AS x FROM encounters WHERE TOTAL_CLAIM_COST IS NOT NULL),
c AS (SELECT quantile_cont(x, 0.99) AS cap FROM raw),
v AS (SELECT least(x, cap) AS x FROM raw, c),
s AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
b AS (SELECT mn, (mx - mn) / 60 AS w,
             CASE WHEN mx = mn THEN 1 ELSE least(60, CAST(floor((x - mn) / ((mx - mn) / 60)) AS INTEGER) + 1) END AS bin
      FROM v, s)
SELECT bin, mn + (bin - 1) * w AS lo, mn + (bin - 1) * w + w AS hi, count(*) AS count
FROM b GROUP BY bin, mn, w
