"""Quote Python values and identifiers for use in Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

Scalar = str | bool | int | float | Decimal | date | None

# The dollar sign is escaped because Spark expands ${...} even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Format `value` as a SQL literal. Strings are escaped, so untrusted input is safe."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case bool() | int():
            return str(value)
        case float():
            return f"DOUBLE('{value}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def literals(values: Iterable[Scalar]) -> str:
    """Format `values` as comma-separated SQL literals for use in IN or array()."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote `name` as a single column, view or function identifier."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"
