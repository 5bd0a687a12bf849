"""Helpers for joining operator results back to their input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, StringType

from funnelworks.functions.sqltext import identifier
from funnelworks.operators.frames import summarize
from funnelworks.operators.skew import HotKeys, salted_join
from funnelworks.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.funnelworks.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 1024**2

# Size of a numeric value in a broadcast hash table, including table overhead.
_VALUE_BYTES = 16

# A Bloom filter has at most this many 64-bit words (16 MB as a broadcast table). Each key sets one
# bit in its word per 6-bit hash field; the fields start at the bit offsets below.
_BLOOM_FILTER_WORDS = 1 << 19
_BLOOM_HASH_SHIFTS = (32, 40, 48)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which should be materialized because its size is measured first.

    A small lookup table is broadcast. Otherwise both sides are shuffled, salting the hot keys of
    the first join column. For inner and left semi joins, a Bloom filter drops most unmatched rows
    before the shuffle.

    Detecting hot keys evaluates `df` an extra time. Pass them as `hot` if that is expensive.
    """
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if how in ("inner", "left_semi"):
        df = apply_bloom_filter(df, lookup_df, on)
    return salted_join(df, lookup_df, on, how, hot)


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all rows of `df` with a match in `lookup_df`, plus some false positives.

    The Bloom filter has a fixed size. Its false positive rate is under 1% for one million keys and
    about 20% for ten million.
    """
    cast_keys = (
        f"try_cast({identifier(c)} AS {df.schema[c].dataType.simpleString()})"
        for c in on
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_index = f"({key_hash} & {_BLOOM_FILTER_WORDS - 1})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    word_column = unique_column_name(df, "_word")
    mask_column = unique_column_name(df, "_mask")
    bloom_df = summarize(
        lookup_df, f"{word_index} AS {word_column}", **{mask_column: f"bit_or({bits})"}
    )
    might_contain = expr(
        f"{word_index} = {word_column} AND (({bits}) & ~{mask_column}) = 0"
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def count_occurrences(
    occurrences_df: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Count occurrences, as `uses`, of each `column` value also in the materialized `keys_df`.

    A small `keys_df` is broadcast to filter before aggregating. A large one is joined afterwards.
    """
    values_df = occurrences_df.select(column)
    keys_df = keys_df.select(column)
    if _fits_broadcast(keys_df):
        values_df = values_df.join(broadcast(keys_df), column, "left_semi")
        return summarize(values_df, column, uses="count(*)")
    return summarize(values_df, column, uses="count(*)").join(
        keys_df, column, "left_semi"
    )


def row_key(id_column: str, content_expr: str) -> str:
    """Build a SQL join key whose content hash distinguishes rows with null or duplicate IDs."""
    return f"named_struct('id', {identifier(id_column)}, 'content', xxhash64({content_expr}))"


def join_by_row_key(df: DataFrame, results_df: DataFrame, key_column: str) -> DataFrame:
    """Left join `results_df` to `df` on a `row_key` column.

    Exact duplicate rows share a key, so content-based salting cannot spread them out. Spark splits
    such skewed partitions itself, but not if the other side is aggregated in the same stage, so
    `results_df` is materialized first.
    """
    return df.join(materialize(results_df), key_column, "left")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    size_exprs = [str(_VALUE_BYTES * len(df.columns))]
    for field in df.schema:
        column = identifier(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"{_VALUE_BYTES}L * coalesce(array_size({column}), 0)")
    return summarize(
        df, size=f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first().size <= int(max_bytes)
