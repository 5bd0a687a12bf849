-- Texts and deals per pair of present group and group by the rule table.
SELECT
    rule_set, group_name AS old_group, new_group, count(*) AS texts,
    sum(COLUMNS(['opportunities', 'closed_won', 'closed_lost']))::BIGINT
FROM text_usage JOIN rule_winners USING (rule_set, text_key)
GROUP BY ALL
