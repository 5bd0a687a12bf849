-- An amount with a decimal comma, without the currency sign and no-break spaces.
try_cast(
    translate(
        regexp_extract(
            regexp_replace($1, 'US\$|\x{00A0}', '', 'g'),
            '^ *([+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?) *$', 1),
        ',', '.')
    AS DECIMAL(12, 2))
