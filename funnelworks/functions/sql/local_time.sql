-- An ISO date or time, without its zone.
CASE WHEN trim($1, ' ') NOT LIKE '0000%' AND regexp_full_match(
        trim($1, ' '),
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_cast(regexp_replace(trim($1, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END
