-- The months of revenue that repay each month's spend.
WITH months AS (
    SELECT month, count(ltv) AS wins, spend, coalesce(sum(ltv) / 12, 0) AS new_monthly_revenue
    FROM distinct_deals FULL JOIN booked_months USING (month)
    WHERE month IS NOT NULL
    GROUP BY month, spend
)
SELECT
    *,
    spend::DOUBLE / nullif(greatest(new_monthly_revenue, 0), 0) AS payback_months,
    (sum(spend) OVER recent)::DOUBLE / nullif(greatest(sum(new_monthly_revenue) OVER recent, 0), 0)
        AS trailing_payback_months
FROM months
WINDOW recent AS (ORDER BY month RANGE INTERVAL 2 MONTHS PRECEDING)
