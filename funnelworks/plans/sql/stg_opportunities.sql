-- Each distinct repaired opportunity row.
SELECT DISTINCT * REPLACE (
    short_date(demo_set_date) AS demo_set_date,
    short_date(close_date) AS close_date)
FROM opportunities
