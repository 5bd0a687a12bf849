-- The items of list-shaped text; null if it is unreadable.
CASE
    WHEN regexp_full_match(coalesce($1, 'null'), '(?i) *(nan|null) *')
        OR translate($1, E' \t\n\r\f' || chr(11), '') IN ('[]', '['''']') THEN []::VARCHAR[]
    WHEN NOT json_valid(translate($1, '''', '"')) THEN NULL
    WHEN json_type(translate($1, '''', '"')) = 'ARRAY'
        THEN from_json(translate($1, '''', '"'), '["VARCHAR"]')
    ELSE [translate($1, '''', '"') ->> '$']
END
