"""SQL expressions for parsing lists serialized as strings, such as `['pizza', 'sushi']`."""

from pyspark.sql import SparkSession

from funnelworks.functions.sqltext import identifier, literal, literals

SQL_FUNCTION = "clean_str_array"

# Empty-list markers in the exports: the common spellings, then case and whitespace variants.
_COMMON_EMPTY_VALUES = ("nan", "null", "[]", "['']")
_EMPTY_LIST_PATTERN = r"\A(?: *(?i:nan|null) *|\s*\[\s*(?:'\s*'\s*)?\]\s*)\z"

# Fast path: nearly every list has this format, without escapes, and can simply be split. An
# item must not start with a comma, or it could be mistaken for a separator. The quantifiers
# are possessive so that very long lists do not overflow the regex engine's stack.
_SIMPLE_ITEM_PATTERN = r"""'[^'"\\\x00-\x20,][^'"\\\x00-\x1f]*+'"""
_SIMPLE_LIST_PATTERN = rf"\A\[{_SIMPLE_ITEM_PATTERN}(?:, {_SIMPLE_ITEM_PATTERN})*+\]\z"

_QUOTE = literal("'")
_DOUBLE_QUOTE = literal('"')
_SIMPLE_SEPARATOR = literal("', '")
_JSON_SEPARATOR = literal('","')
_EMPTY_ARRAY = "CAST(array() AS ARRAY<STRING>)"


def parse_list(text: str) -> str:
    """Parse a serialized list into an array, or null if it is malformed.

    Apart from empty-list markers, the text must be valid JSON after replacing single quotes
    with double quotes.
    """
    return f"""CASE
        WHEN {_is_common_empty_value(text)} THEN {_EMPTY_ARRAY}
        WHEN {text} RLIKE {literal(_SIMPLE_LIST_PATTERN)} THEN {_split(text, _SIMPLE_SEPARATOR, _QUOTE)}
        ELSE {_parse_irregular_list(text)}
    END"""


def clean_list(text: str) -> str:
    """Parse a serialized list, falling back to an empty array for null or malformed input."""
    return f"coalesce({parse_list(text)}, {_EMPTY_ARRAY})"


def canonical_list(text: str) -> str:
    """Serialize the `clean_list` items as compact JSON that is equal if and only if they are.

    Most lists need no parsing for this, and it is cheaper to compare and shuffle than an array.
    """
    return f"""CASE
        WHEN {_is_common_empty_value(text)} THEN '[]'
        WHEN {text} RLIKE {literal(_SIMPLE_LIST_PATTERN)}
            THEN replace(replace({text}, {_SIMPLE_SEPARATOR}, {_JSON_SEPARATOR}), {_QUOTE}, {_DOUBLE_QUOTE})
        ELSE coalesce(to_json({_parse_irregular_list(text)}), '[]')
    END"""


def parse_canonical_list(json: str) -> str:
    """Parse the output of `canonical_list` into an array."""
    return rf"""CASE
        WHEN {json} = '[]' THEN {_EMPTY_ARRAY}
        WHEN contains({json}, '\\') OR contains({json}, 'null') THEN {_parse_string_array(json)}
        ELSE {_split(json, _JSON_SEPARATOR, _DOUBLE_QUOTE)}
    END"""


def list_text(items: str) -> str:
    """Serialize an array as compact uppercase JSON, such as `["A","B C"]`."""
    return f"upper(to_json({items}))"


def register_list_cleaner(spark: SparkSession, name: str = SQL_FUNCTION) -> None:
    """Register `clean_list` as a temporary SQL function. Spark inlines the body."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {identifier(name)}(list_text STRING) "
        f"RETURNS ARRAY<STRING> RETURN {clean_list('list_text')}"
    )


def _is_common_empty_value(text: str) -> str:
    return f"({text} IS NULL OR {text} IN ({literals(_COMMON_EMPTY_VALUES)}))"


def _split(text: str, sep: str, quote: str) -> str:
    """Split a bracketed list into items, assuming no item contains the quote character."""
    return f"split(replace(substring({text}, 3, length({text}) - 4), {sep}, {quote}), {quote})"


def _parse_irregular_list(text: str) -> str:
    json = f"replace({text}, {_QUOTE}, {_DOUBLE_QUOTE})"
    return f"if({text} RLIKE {literal(_EMPTY_LIST_PATTERN)}, {_EMPTY_ARRAY}, {_parse_json_items(json)})"


def _parse_json_items(json: str) -> str:
    """Parse JSON into an array, wrapping non-array values. Invalid JSON yields null.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the text
    is parsed as `[text, "sentinel"]`. The sentinel is the text's own MD5 hash, which the text
    cannot contain, so it is the second element only if the text is exactly one value.
    """
    wrapped = _parse_string_array(f"""concat('[', {json}, ',"', md5({json}), '"]')""")
    return rf"""CASE WHEN get({wrapped}, 1) = md5({json}) THEN
        if({json} RLIKE r'\A\s*\[', {_parse_string_array(json)}, slice({wrapped}, 1, 1)) END"""


def _parse_string_array(json: str) -> str:
    return f"from_json({json}, 'array<string>', map('allowNonNumericNumbers', 'false'))"
