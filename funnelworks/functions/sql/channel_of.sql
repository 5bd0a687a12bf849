-- The channel group of a normalized source text. The pairs are in order of precedence.
if($1 IS NULL, NULL, coalesce(
    [rule[2] FOR rule IN [
        ['FACEBOOK', 'PAID_SOCIAL'], ['IG', 'PAID_SOCIAL'], ['COLD CALL', 'OUTBOUND'],
        ['MEDIA', 'MEDIA'], ['YOUTUBE', 'VIDEO'], ['GOOGLE', 'SEARCH'],
        ['REFERRAL', 'REFERRAL'], ['WORD OF MOUTH', 'WOM']
    ] IF contains($1, rule[1])][1],
    'OTHER'))
