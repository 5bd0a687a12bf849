-- The fact rows that start in the reporting window.
SELECT *
FROM fact_opportunity
SEMI JOIN report_windows ON is_default AND opp_start_date BETWEEN start_date AND end_date
