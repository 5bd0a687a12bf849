-- The versions of all deals, with their groups taken from the rule table.
WITH winners AS (SELECT * FROM rule_winners(keyword_rules => keyword_rules))
SELECT versions.* REPLACE (
    channel.new_group AS channel_group,
    coalesce(reason.new_group, 'OTHER') AS loss_reason_group,
    demo_held_date IS NOT NULL AND reason.new_group IS DISTINCT FROM 'NO_SHOW' AS is_held)
FROM deal_versions AS versions
    LEFT JOIN winners AS channel
        ON channel.rule_set = 'channel' AND channel.text_key = source_channel
    LEFT JOIN winners AS reason
        ON reason.rule_set = 'reason' AND reason.text_key = lost_reason
