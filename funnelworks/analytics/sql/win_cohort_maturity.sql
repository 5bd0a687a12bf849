-- Each start month's wins and losses up to each age.
WITH aged AS (
    SELECT
        month_of(opp_start_date) AS cohort_month, unnest(range(13))::INT AS age_months,
        date_diff('month', opp_start_date, close_date) AS closing_age, is_won, is_lost
    FROM deal_rows
)
SELECT
    cohort_month, age_months, count(*) AS opportunities,
    count(*) FILTER (is_won AND closing_age <= age_months) AS won_by_then,
    count(*) FILTER (is_lost AND closing_age <= age_months) AS lost_by_then,
    won_by_then / count(*) AS win_share
FROM aged
WHERE date_diff('month', cohort_month, DATE '2024-09-01') >= age_months
GROUP BY cohort_month, age_months
