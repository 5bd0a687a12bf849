-- The population stability index of each lead trait against the half year before.
WITH forms AS (
    SELECT *
    FROM stg_leads JOIN report_windows ON form_submission_date BETWEEN start_date AND end_date
),
lists AS (
    SELECT
        is_default,
        unnest(['marketplaces_used', 'online_ordering_used', 'cuisine_types']) AS trait,
        unnest([marketplaces_used, online_ordering_used, cuisine_types]) AS items,
        row_number() OVER () AS form
    FROM forms
),
mentions AS (
    SELECT DISTINCT form, is_default, trait, label(item) AS value
    FROM lists, unnest(if(len(items) = 0, [NULL], items)) AS listed (item)
),
amounts AS (
    SELECT
        is_default, unnest(['predicted_sales', 'location_count']) AS trait,
        unnest([predicted_sales, location_count]) AS amount
    FROM forms
    UNION ALL
    SELECT is_default, trait || '_length', len(items) FROM lists
),
traits AS (
    SELECT is_default, trait, value, 1 / count(*) OVER (PARTITION BY form, trait) AS weight
    FROM mentions
    UNION ALL
    SELECT is_default, trait, if(amount < 1, -1, floor(log2(amount)))::VARCHAR, 1 FROM amounts
    UNION ALL
    SELECT
        is_default, unnest(['status', 'connected_with_decision_maker']),
        unnest([label(status), connected_with_decision_maker::VARCHAR]), 1
    FROM forms
),
shares AS (
    SELECT
        trait,
        sum(if(is_default, 0, weight)) AS earlier,
        sum(if(is_default, weight, 0)) AS later,
        (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY trait) AS q,
        (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY trait) AS p
    FROM traits
    GROUP BY trait, value
)
SELECT
    trait,
    round(sum(earlier))::BIGINT AS leads_before,
    round(sum(later))::BIGINT AS leads,
    sum((p - q) * ln(p / q)) AS stability_index,
    if(stability_index < 0.1, 'none', if(stability_index < 0.25, 'moderate', 'major')) AS shift
FROM shares
GROUP BY trait
