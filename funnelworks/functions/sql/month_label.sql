-- The first day of a month written like Jan-24.
CASE WHEN regexp_full_match($1, '[A-Za-z]{3}-\d\d')
    THEN try_strptime($1[:3] || ' 20' || $1[5:], '%b %Y')::DATE END
