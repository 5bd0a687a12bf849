-- The texts that match no group, several, or one only inside a word.
WITH keywords (rule_set, keyword) AS (
    SELECT 'channel', unnest([
        'FACEBOOK', 'IG', 'COLD CALL', 'MEDIA', 'YOUTUBE', 'GOOGLE', 'REFERRAL', 'WORD OF MOUTH'])
    UNION ALL
    SELECT 'reason', unnest([
        'NO DEMO HELD', 'NO DECISION', 'NON-RESPONSIVE', 'PRICE', 'POS', 'MISSING FEATURES',
        'NOT A DECISION MAKER', 'BAD FIT', 'LOST TO COMPETITOR'])
),
matches AS (
    SELECT
        texts.rule_set, text_key, group_name, opportunities,
        count(DISTINCT if(texts.rule_set = 'channel', channel_of(keyword), reason_of(keyword)))
            FILTER (keyword IS NOT NULL)::INT AS groups_matched,
        bool_or(regexp_matches(text_key, '(^|[^A-Z])' || keyword || '($|[^A-Z])')) AS whole_word
    FROM text_usage AS texts
    LEFT JOIN keywords ON keywords.rule_set = texts.rule_set AND contains(text_key, keyword)
    GROUP BY texts.rule_set, text_key, group_name, opportunities
)
SELECT
    rule_set, text_key, group_name,
    CASE groups_matched WHEN 0 THEN 'unmapped' WHEN 1 THEN 'inside_word' ELSE 'ambiguous' END
        AS finding,
    groups_matched, opportunities
FROM matches
WHERE groups_matched <> 1 OR NOT whole_word
