-- The three standard checks.
SELECT 'held_exceeds_set' AS check_name, count(*) AS offending_rows FROM qa_held_exceeds_set
UNION ALL
SELECT 'rows_time_but_no_demo', * FROM qa_no_show_with_demo_time
UNION ALL
SELECT 'opp_start_lt_created', * FROM qa_start_before_created
