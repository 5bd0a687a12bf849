-- The corrected daily funnel for the second half of 2024, and the reported one elsewhere.
SELECT *, true AS backfilled
FROM incremental_funnel_daily
WHERE dt BETWEEN '2024-07-01' AND '2024-12-31'
UNION ALL
SELECT *, false
FROM funnel_daily
WHERE (dt BETWEEN '2024-07-01' AND '2024-12-31') IS NOT TRUE
