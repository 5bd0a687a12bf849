-- How far each month's leads got.
SELECT
    month_of(form_submission_date) AS month,
    upper(connected_with_decision_maker::VARCHAR) AS connected_with_dm,
    count(*) AS leads,
    count(opportunity_id) AS with_opportunity,
    count(*) FILTER (is_set) AS demos_set,
    count(*) FILTER (is_held) AS demos_held,
    count(*) FILTER (is_won) AS closed_won,
    closed_won / count(*) AS lead_to_win_rate
FROM lead_outcomes
GROUP BY month, connected_with_dm
