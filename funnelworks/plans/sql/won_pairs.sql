-- Each won row with each lead row linked to it, or alone if it has none.
SELECT
    opportunity_id, lead_id, close_date, month_of(close_date) AS month, channel_group,
    lifetime_value(predicted_sales) AS ltv
FROM deal_rows LEFT JOIN fact_lead ON converted_opportunity_id = opportunity_id
WHERE is_won
