"""Cleansing transformations that replace columns with their cleaned values.

Unparseable numbers become null and unparseable lists become empty. Unparseable dates also become
null unless `strict` is set, in which case the first one fails the job.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from funnelworks.functions import lists, parsing
from funnelworks.functions.sqltext import Scalar, identifier, literal
from funnelworks.operators.frames import derive

# Types for which casting to string preserves equality. Doubles are excluded: 0.0 equals -0.0.
_STRING_COMPARABLE_TYPES = ("string", "bigint")


def drop_duplicate_rows(
    rows: DataFrame, unused_columns: Collection[str] = ()
) -> DataFrame:
    """Deduplicate rows across all columns, treating nulls as equal.

    Each task deduplicates locally before the shuffle, so heavily repeated rows do not cause skew.

    Pass columns that no downstream step selects as `unused_columns`. The string and bigint ones
    are then compared through a single SHA-256 digest, which lets Spark prune them from the
    shuffle. The result has all columns either way.
    """
    hashed_columns = [
        name
        for name, dtype in rows.dtypes
        if name in unused_columns and dtype in _STRING_COMPARABLE_TYPES
    ]
    if not hashed_columns:
        return rows.distinct()
    dedup_keys = [name for name in rows.columns if name not in hashed_columns] + [
        "_digest"
    ]
    return (
        derive(rows, _digest=_digest(hashed_columns))
        .dropDuplicates(dedup_keys)
        .drop("_digest")
    )


def repair_century(
    rows: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse dates, repairing an invalid or missing century as in `0024-03-05`."""
    return _clean_columns(rows, columns, parsing.short_date, strict)


def clean_month_labels(
    rows: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse labels such as `Jan-24` as the first day of that month."""
    return _clean_columns(rows, columns, parsing.month_label, strict)


def coerce_timestamps(
    rows: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Convert ISO strings, dates and timestamps to timestamps without a time zone."""
    return _clean_columns(
        rows, columns, lambda value: parsing.local_time(f"string({value})"), strict
    )


def clean_currency(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse currency strings as exact decimal amounts."""
    return _clean_columns(rows, columns, parsing.money)


def clean_decimal_commas(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings with a decimal comma, such as `1000,5`, as doubles."""
    return _clean_columns(rows, columns, parsing.decimal_comma)


def clean_whole_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings such as `3` or `2.5` and round them to integers."""
    return _clean_columns(rows, columns, parsing.whole_number)


def clean_list_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse stringified lists as non-null arrays."""
    return _clean_columns(rows, columns, lists.clean_list)


def normalize_labels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert values of any primitive type to trimmed, uppercase strings."""
    return _clean_columns(
        rows, columns, lambda value: parsing.label(f"string({value})")
    )


def lists_to_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Serialize arrays as uppercase JSON strings for tools that cannot display arrays."""
    return _clean_columns(rows, columns, lists.list_text)


def fill_defaults(rows: DataFrame, defaults: Mapping[str, Scalar]) -> DataFrame:
    """Fill nulls with each column's default, preserving zeros and empty strings."""
    fill_exprs = {
        name: f"coalesce({identifier(name)}, {literal(v)})"
        for name, v in defaults.items()
    }
    return derive(rows, **fill_exprs)


def _digest(columns: Sequence[str]) -> str:
    # Length-prefix each value (-1 for null) so different rows never concatenate to the same string.
    string_exprs = (f"string({identifier(name)})" for name in columns)
    fields = ", ".join(
        f"string(coalesce(octet_length({expr}), -1)), {expr}" for expr in string_exprs
    )
    return f"unhex(sha2(concat_ws(':', {fields}), 256))"


def _clean_columns(
    rows: DataFrame,
    columns: Sequence[str],
    rule: Callable[[str], str],
    strict: bool = False,
) -> DataFrame:
    def build_clean_expr(column: str) -> str:
        return (
            parsing.fail_if_unparseable(column, rule(column))
            if strict
            else rule(column)
        )

    return derive(
        rows, **{name: build_clean_expr(identifier(name)) for name in columns}
    )
