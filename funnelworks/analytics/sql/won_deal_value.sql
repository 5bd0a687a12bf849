-- The value of each pair of a win and a lead.
SELECT
    opportunity_id, lead_id, month, channel_group, ltv / 12 AS est_monthly_rev, ltv AS est_ltv_12m
FROM won_pairs
