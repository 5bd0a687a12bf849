-- Lifetime value over acquisition cost.
SELECT
    month, channel_group, total_spend_month, avg_ltv_12m, naive_cac,
    avg_ltv_12m / nullif(naive_cac, 0) AS ltv_to_cac
FROM cac_ltv
