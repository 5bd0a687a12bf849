-- A number rounded half away from zero.
CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(round(try_cast(trim($1) AS DECIMAL(38, 18))) AS BIGINT) END
