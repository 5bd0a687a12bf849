-- The most recent version of each lead.
SELECT
    lead_id, last_sales_activity_ts, converted_opportunity_id, status, form_submission_ts,
    predicted_sales, location_count, count(*) OVER (PARTITION BY lead_id) AS versions
FROM typed_leads
WHERE lead_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY lead_id
    ORDER BY
        last_sales_activity_ts DESC NULLS LAST, converted_opportunity_id DESC NULLS LAST,
        status DESC NULLS LAST, form_submission_ts DESC NULLS LAST, predicted_sales DESC,
        location_count DESC)
