-- Each staged lead with how far its opportunity got.
WITH deals AS (
    SELECT opportunity_id, bool_or(COLUMNS(['is_set', 'is_held', 'is_won']))
    FROM deal_rows GROUP BY ALL
)
SELECT * FROM stg_leads LEFT JOIN deals ON opportunity_id = converted_opportunity_id
