-- Staged leads with timestamps, labels and defaults.
SELECT
    lead_id,
    form_submission_date::TIMESTAMP AS form_submission_ts,
    local_time(first_meeting_booked_date) AS first_meeting_booked_ts,
    local_time(last_sales_activity_date) AS last_sales_activity_ts,
    coalesce(predicted_sales, 0) AS predicted_sales,
    label(status) AS status,
    upper(connected_with_decision_maker::VARCHAR) AS connected_with_dm,
    upper(to_json(marketplaces_used)::VARCHAR) AS marketplaces_used_raw,
    upper(to_json(online_ordering_used)::VARCHAR) AS online_ordering_raw,
    upper(to_json(cuisine_types)::VARCHAR) AS cuisine_raw,
    coalesce(location_count, 1) AS location_count,
    converted_opportunity_id
FROM stg_leads
