-- Each opportunity id whose links are broken or shared.
WITH deals AS (
    SELECT opportunity_id, count(*) AS opportunity_rows, count(*) FILTER (is_won) AS won_rows
    FROM deal_rows GROUP BY ALL
),
links AS (
    SELECT
        converted_opportunity_id AS opportunity_id, count(*) AS lead_rows,
        count(DISTINCT lead_id) AS distinct_leads
    FROM fact_lead GROUP BY ALL
)
SELECT
    opportunity_id,
    CASE
        WHEN deals.opportunity_rows IS NULL THEN 'missing_opportunity'
        WHEN deals.won_rows > 0 AND links.lead_rows IS NULL THEN 'win_without_lead'
        WHEN links.lead_rows > 1 THEN 'several_lead_rows'
    END AS issue,
    coalesce(COLUMNS(['opportunity_rows', 'won_rows', 'lead_rows', 'distinct_leads']), 0)
FROM deals FULL JOIN links USING (opportunity_id)
WHERE opportunity_id IS NOT NULL AND issue IS NOT NULL
