-- The reported attributes of each typed lead.
SELECT
    lead_id, form_submission_ts::DATE AS form_submission_date, status, connected_with_dm,
    location_count, predicted_sales, converted_opportunity_id
FROM typed_leads
