"""SQL expressions for parsing dates, timestamps, numbers and labels from exported text.

Parsers yield null for invalid input. A regex guards each cast because Spark's casts are more
permissive than the export formats: `1d` is a valid double and `2024` a valid timestamp. No
parser depends on the session's time zone or ANSI mode.
"""

from funnelworks.functions.sqltext import literal

# Formats of the CRM and finance exports.
CENTURY = "20"
CURRENCY_SIGN = "US$"
THOUSANDS_SEPARATOR = "\N{NO-BREAK SPACE}"
_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_DIGITS_ONLY = r"\A\d{1,18}\z"
_SHORT_DATE = r"\A\d\d-\d\d-\d\d\z"
_MONTH_LABEL = r"\A(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-\d\d\z"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_LOCAL_TIME = rf"\A *({_ISO_DATE}(?:{_TIME_OF_DAY}(?={_UTC_OFFSET}? *\z)|(?= *\z)))"


def short_date(text: str) -> str:
    """Parse a trailing `yy-MM-dd` as a date in this century: `0024-03-05` becomes 2024-03-05."""
    suffix = f"substring({text}, -8)"
    return f"""CASE WHEN {suffix} RLIKE {literal(_SHORT_DATE)}
        THEN try_cast({literal(CENTURY)} || {suffix} AS DATE) END"""


def month_label(text: str) -> str:
    """Parse a case-insensitive label like `Jan-24` as the first day of that month."""
    return f"""CASE WHEN {text} RLIKE {literal(_MONTH_LABEL)}
        THEN to_date(replace({text}, '-', '-{CENTURY}'), 'MMM-yyyy') END"""


def local_time(text: str) -> str:
    """Parse an ISO date or timestamp as TIMESTAMP_NTZ. Any UTC offset is dropped, not applied."""
    return (
        f"try_cast(regexp_extract({text}, {literal(_LOCAL_TIME)}, 1) AS TIMESTAMP_NTZ)"
    )


def decimal_comma(text: str) -> str:
    """Parse a finite double with a comma or point as the decimal separator."""
    normalized = f"replace({text}, ',', '.')"
    number = f"try_cast({normalized} AS DOUBLE)"
    # Adding zero normalizes -0.0 to 0.0, so the two are equal in byte-level comparisons.
    return f"""CASE WHEN {normalized} RLIKE {literal(_NUMBER)} AND abs({number}) < DOUBLE('inf')
        THEN {number} + 0D END"""


def whole_number(text: str) -> str:
    """Parse a number as BIGINT, rounding half away from zero. Overflow yields null."""
    rounded = f"try_cast({_parse_decimal(text, 'DECIMAL(19, 0)')} AS BIGINT)"
    return f"if({text} RLIKE {literal(_DIGITS_ONLY)}, bigint({text}), {rounded})"


def money(text: str) -> str:
    """Parse an amount like `US$ 12 345,67`, grouped by no-break spaces, to two decimal places.

    A comma is always the decimal separator, so `US$1,234` is 1.23 and `US$1,234.56` is invalid.
    """
    for symbol in (CURRENCY_SIGN, THOUSANDS_SEPARATOR):
        text = f"replace({text}, {literal(symbol)})"
    return _parse_decimal(f"replace({text}, ',', '.')", "DECIMAL(12, 2)")


def label(text: str) -> str:
    """Trim spaces and convert to uppercase. Tabs and no-break spaces are preserved."""
    return f"upper(trim({text}))"


def is_unparseable(text: str, parsed: str) -> str:
    """Build a predicate that is true when `text` is non-null but `parsed` is null."""
    return f"({text} IS NOT NULL AND ({parsed}) IS NULL)"


def fail_if_unparseable(text: str, parsed: str) -> str:
    """Wrap `parsed` so that invalid input fails the job with the column name and value."""
    message = f"concat({literal(f'Unreadable date in {text}: [')}, {text}, ']')"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({parsed}, raise_error({message})) END"


def _parse_decimal(text: str, decimal_type: str) -> str:
    # An extreme exponent, as in 1e-999999999, makes even try_cast fail the job, so check the
    # magnitude first.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE WHEN {text} RLIKE {literal(_NUMBER)} AND {magnitude} < 1e20
        THEN if({magnitude} < 1e-3, 0BD, try_cast({text} AS {decimal_type})) END"""
