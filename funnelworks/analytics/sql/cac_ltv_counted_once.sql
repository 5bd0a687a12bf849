-- Acquisition cost and lifetime value from distinct deals and booked spend.
SELECT
    month, channel_group, count(*) AS wins, avg(ltv) AS avg_ltv_12m, spend AS total_spend_month,
    spend::DOUBLE / count(*) AS naive_cac
FROM distinct_deals LEFT JOIN booked_months USING (month)
GROUP BY month, channel_group, spend
