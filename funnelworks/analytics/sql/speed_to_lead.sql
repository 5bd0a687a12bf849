-- Forms by the delay until the first call or text.
WITH forms AS (
    SELECT
        *,
        least(local_time(first_sales_call_date), local_time(first_text_sent_date))::DATE
            - form_submission_date AS delay
    FROM stg_leads
    WHERE form_submission_date IS NOT NULL
)
SELECT
    month_of(form_submission_date) AS month,
    CASE
        WHEN delay > 7 THEN 'later'
        WHEN delay > 1 THEN 'within_week'
        WHEN delay = 1 THEN 'next_day'
        WHEN delay = 0 THEN 'same_day'
        WHEN delay < 0 THEN 'before_form'
        ELSE 'never'
    END AS bucket,
    count(*) AS leads,
    count(local_time(first_meeting_booked_date)) AS meetings,
    count(converted_opportunity_id) AS converted,
    converted / count(*) AS conversion_rate,
    avg(list_sum([0, sales_call_count, sales_text_count, sales_email_count])) AS avg_attempts
FROM forms
GROUP BY month, bucket
