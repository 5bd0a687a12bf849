-- The two short dates of each raw opportunity.
SELECT
    opportunity_id, short_date(demo_set_date) AS demo_set_date, short_date(close_date) AS close_date
FROM opportunities
