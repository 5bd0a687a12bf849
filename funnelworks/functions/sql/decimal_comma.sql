-- A finite number with a decimal comma or point. Minus zero is zero.
CASE WHEN regexp_full_match($1, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(translate($1, ', ', '.') AS DOUBLE))
    THEN try_cast(translate($1, ', ', '.') AS DOUBLE) + 0::DOUBLE END
