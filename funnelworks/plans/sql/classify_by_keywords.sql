-- Each opportunity row with the groups that the rule table gives it.
SELECT
    opportunity_id,
    source_channel, channel.new_group AS channel_group, channel.rule_id AS channel_rule_id,
    lost_reason, reason.new_group AS reason_group, reason.rule_id AS reason_rule_id
FROM typed_opportunities
LEFT JOIN rule_winners AS channel
    ON channel.rule_set = 'channel' AND channel.text_key = source_channel
LEFT JOIN rule_winners AS reason
    ON reason.rule_set = 'reason' AND reason.text_key = lost_reason
