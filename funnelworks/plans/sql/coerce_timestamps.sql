-- The two times of each raw opportunity.
SELECT opportunity_id, local_time(created_date) AS created_date, local_time(demo_time) AS demo_time
FROM opportunities
