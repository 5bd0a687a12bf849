-- Each raw text that its date rule cannot read.
WITH cells (table_name, record_id, column_name, raw_value, parsed) AS (
    SELECT
        'leads',
        lead_id,
        unnest(['form_submission_date', 'first_meeting_booked_date', 'last_sales_activity_date']),
        unnest([form_submission_date, first_meeting_booked_date, last_sales_activity_date]),
        unnest([
            short_date(form_submission_date), local_time(first_meeting_booked_date),
            local_time(last_sales_activity_date)])
    FROM leads
    UNION ALL
    SELECT
        'opportunities',
        opportunity_id,
        unnest(['demo_set_date', 'close_date', 'created_date', 'demo_time']),
        unnest([demo_set_date, close_date, created_date, demo_time]),
        unnest([
            short_date(demo_set_date), short_date(close_date), local_time(created_date),
            local_time(demo_time)])
    FROM opportunities
    UNION ALL
    SELECT 'expenses_advertising', NULL, 'month', month, month_label(month)
    FROM expenses_advertising
    UNION ALL
    SELECT 'expenses_salary_and_commissions', NULL, 'month', month, month_label(month)
    FROM expenses_salary_and_commissions
)
SELECT table_name, column_name, record_id, raw_value, count(*) AS row_count
FROM cells
WHERE raw_value IS NOT NULL AND parsed IS NULL
GROUP BY ALL
