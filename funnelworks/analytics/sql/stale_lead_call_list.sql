-- The hundred most valuable neglected leads per open status.
SELECT
    status,
    row_number() OVER (PARTITION BY status ORDER BY predicted_sales DESC, lead_id)::INT
        AS list_rank,
    lead_id,
    (DATE '2024-09-30' - coalesce(last_sales_activity_ts, form_submission_ts)::DATE)::INT
        AS idle_days,
    lifetime_value(predicted_sales) AS est_ltv_12m
FROM latest_lead_per_id
WHERE converted_opportunity_id IS NULL
    AND status IN ('NEW', 'WORKING', 'NURTURE')
    AND (idle_days < 30) IS NOT TRUE
QUALIFY list_rank <= 100
