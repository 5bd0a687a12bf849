-- Conversions and wins per list item.
WITH lists AS (
    SELECT
        *,
        unnest(['marketplaces_used', 'online_ordering_used', 'cuisine_types']) AS list_name,
        unnest([marketplaces_used, online_ordering_used, cuisine_types]) AS items
    FROM lead_outcomes
),
tags AS (SELECT *, unnest(list_distinct([label(item) FOR item IN items])) AS tag FROM lists)
SELECT
    list_name, tag, count(*) AS leads, count(converted_opportunity_id) AS converted,
    count(*) FILTER (is_won) AS won, won / count(*) AS win_rate,
    avg(predicted_sales) AS avg_predicted_sales
FROM tags
WHERE tag <> ''
GROUP BY list_name, tag
