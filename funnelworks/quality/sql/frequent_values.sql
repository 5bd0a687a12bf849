-- The values that hold at least 1% of their column.
WITH cells (column_name, value) AS (
    SELECT 'converted_opportunity_id', converted_opportunity_id FROM leads
    UNION ALL
    SELECT
        unnest(['account_id', 'how_did_you_hear_about_us_c', 'lost_reason_c']),
        unnest([account_id, label(how_did_you_hear_about_us_c), label(lost_reason_c)])
    FROM opportunities
)
SELECT
    column_name, value, count(*) AS approx_count,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total
FROM cells
WHERE value IS NOT NULL
GROUP BY column_name, value
QUALIFY 100 * approx_count >= total
