-- The number of no-shows that have a demo time.
SELECT count(*) AS rows_time_but_no_demo
FROM qa_offending_opportunities
WHERE check_name = 'rows_time_but_no_demo'
