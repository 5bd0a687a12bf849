-- Each opportunity row with each lifecycle check that it fails.
SELECT
    'rows_time_but_no_demo' AS check_name, opportunity_id, account_id, stage_name,
    NULL::INT AS days_early
FROM deal_rows WHERE demo_held_date IS NOT NULL AND NOT is_held
UNION ALL
SELECT
    'opp_start_lt_created', opportunity_id, account_id, stage_name,
    (created_date - opp_start_date)::INT
FROM deal_rows WHERE opp_start_date < created_date
UNION ALL
SELECT 'close_lt_start', opportunity_id, account_id, stage_name, (opp_start_date - close_date)::INT
FROM deal_rows WHERE close_date < opp_start_date
