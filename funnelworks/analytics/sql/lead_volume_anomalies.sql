-- Each day's forms against the same weekday of the eight weeks before.
WITH days AS (
    SELECT unnest(generate_series(
        min(form_submission_date), DATE '2024-09-30', INTERVAL 1 DAY))::DATE AS dt
    FROM fact_lead
),
counted AS (
    SELECT dt, count(form_submission_date) AS leads
    FROM days LEFT JOIN fact_lead ON form_submission_date = dt
    GROUP BY dt
),
compared AS (
    SELECT today.dt, today.leads, CASE WHEN count(*) = 8 THEN median(past.leads) END AS baseline
    FROM counted AS today
    LEFT JOIN counted AS past
        ON dayofweek(past.dt) = dayofweek(today.dt) AND today.dt - past.dt BETWEEN 7 AND 56
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN NULL
        WHEN leads > 2 * baseline THEN 'spike'
        WHEN 2 * leads < baseline THEN 'drop'
        ELSE 'normal'
    END AS flag
FROM compared
