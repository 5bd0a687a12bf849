-- The three lists of each raw lead.
SELECT
    lead_id,
    coalesce(parse_list(marketplaces_used), []) AS marketplaces_used,
    coalesce(parse_list(online_ordering_used), []) AS online_ordering_used,
    coalesce(parse_list(cuisine_types), []) AS cuisine_types
FROM leads
