-- Each source and reason text with its group and the deals that carry it.
WITH texts AS (
    SELECT
        unnest(['channel', 'reason']) AS rule_set,
        unnest([source_channel, lost_reason]) AS text_key,
        unnest([channel_group, loss_reason_group]) AS group_name,
        is_won,
        is_lost
    FROM deal_rows
)
SELECT
    rule_set, text_key, group_name, count(*) AS opportunities,
    count(*) FILTER (is_won) AS closed_won, count(*) FILTER (is_lost) AS closed_lost
FROM texts
WHERE text_key IS NOT NULL
GROUP BY ALL
