-- The date whose yy-MM-dd ends the text, in this century.
CASE WHEN regexp_full_match($1[-8:], '\d\d-\d\d-\d\d')
    THEN try_strptime('20' || $1[-8:], '%Y-%m-%d')::DATE END
