-- The number of opportunities that start before their creation.
SELECT count(*) AS opp_start_lt_created
FROM qa_offending_opportunities
WHERE check_name = 'opp_start_lt_created'
