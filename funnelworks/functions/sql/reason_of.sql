-- The reason group of a normalized loss reason. The pairs are in order of precedence.
coalesce(
    [rule[2] FOR rule IN [
        ['NO DEMO HELD', 'NO_SHOW'], ['NO DECISION', 'NO_DECISION'],
        ['NON-RESPONSIVE', 'NO_DECISION'], ['PRICE', 'PRICE'], ['POS', 'POS_INTEGRATION'],
        ['MISSING FEATURES', 'FEATURE_GAP'], ['NOT A DECISION MAKER', 'NON_DM'],
        ['BAD FIT', 'BAD_FIT'], ['LOST TO COMPETITOR', 'COMPETITOR']
    ] IF contains($1, rule[1])][1],
    'OTHER')
