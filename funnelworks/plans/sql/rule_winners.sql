-- The best rule of the rule table for each source and reason text.
WITH texts (rule_set, text_key) AS (
    SELECT 'channel', channel_key FROM dim_channel
    UNION ALL
    SELECT 'reason', reason_key FROM dim_reason
)
SELECT texts.rule_set, text_key, coalesce(group_name, 'OTHER') AS new_group, rule_id
FROM texts LEFT JOIN keyword_rules AS rules
    ON rules.rule_set = texts.rule_set
    AND label(keyword) <> ''
    AND contains(text_key, label(keyword))
QUALIFY row_number() OVER (PARTITION BY texts.rule_set, text_key ORDER BY priority, rule_id) = 1
