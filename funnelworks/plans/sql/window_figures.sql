-- The funnel, spend and wins of each reporting window and each named period.
WITH windows AS (SELECT * FROM report_windows UNION ALL BY NAME SELECT * FROM report_periods)
SELECT
    *,
    closed_won / nullif(demos_held, 0) AS win_rate_from_demo,
    total_spend::DOUBLE / nullif(wins, 0) AS naive_cac
FROM windows,
    LATERAL (
        SELECT count(*) AS leads
        FROM fact_lead WHERE form_submission_date BETWEEN start_date AND end_date),
    LATERAL (
        SELECT
            coalesce(sum(opp_created), 0)::BIGINT AS opps,
            sum(COLUMNS('^(demos|closed)_'))::BIGINT
        FROM funnel_daily WHERE dt BETWEEN start_date AND end_date),
    LATERAL (
        SELECT sum(total_spend)::DECIMAL(24, 2) AS total_spend
        FROM monthly_spend WHERE month_date BETWEEN start_date AND end_date),
    LATERAL (
        SELECT count(*) AS wins
        FROM deal_rows WHERE is_won AND close_date BETWEEN start_date AND end_date)
