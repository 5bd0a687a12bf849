-- Leads by decile of predicted sales.
WITH ranked AS (
    SELECT
        *,
        (1 + 10 * (rank() OVER (ORDER BY predicted_sales) - 1) // count(*) OVER ())::INT AS decile
    FROM lead_outcomes
    WHERE predicted_sales IS NOT NULL
)
SELECT
    decile, count(*) AS leads, min(predicted_sales) AS min_sales, max(predicted_sales) AS max_sales,
    avg(lifetime_value(predicted_sales)) AS avg_ltv_12m,
    count(converted_opportunity_id) AS converted, count(*) FILTER (is_won) AS won
FROM ranked
GROUP BY decile
