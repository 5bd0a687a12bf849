-- Every text of the extract and of the saves, with its arrival if the extract lacks it.
WITH texts AS (
    SELECT
        unnest(['channel', 'reason']) AS rule_set,
        unnest([source_channel, lost_reason]) AS text_key,
        unnest([channel_group, loss_reason_group]) AS group_name,
        received_at
    FROM deal_versions
    WHERE is_deleted IS NOT TRUE
)
SELECT
    rule_set, text_key, group_name,
    CASE WHEN count(received_at) = count(*) THEN min(received_at) END AS added_at
FROM texts
WHERE text_key IS NOT NULL
GROUP BY ALL
