"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from funnelworks.functions.sqltext import Scalar, literal, literals
from funnelworks.operators.frames import derive, summarize

# Maps each key that is too large for one task to the number of tasks to distribute it across.
HotKeys = Mapping[Scalar, int]

ROWS_PER_TASK_SETTING = "spark.funnelworks.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Only the largest keys are split. Any other key has under 0.1% of the rows and is left to Spark.
_MAX_HOT_KEYS = 1_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 200

SALT_COLUMN = "_salt"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the values of `key`, including null, that have too many rows for one task.

    Row counts are estimated from a sample of the key column. The estimate only affects
    partitioning, never query results.
    """
    max_rows = rows_per_task(df.sparkSession)
    sample_threshold = min(_HOT_KEY_SAMPLE_HITS, max_rows)
    sample_df = df.selectExpr(key).sample(sample_threshold / max_rows, seed=0)
    return _pieces(summarize(sample_df, key, seen="count(*)"), sample_threshold)


def hot_keys_from_counts(counts_df: DataFrame, key: str, count_column: str) -> HotKeys:
    """Find hot keys from the precomputed row counts in `count_column`, without sampling."""
    return _pieces(
        summarize(counts_df, key, seen=f"sum({count_column})"),
        rows_per_task(counts_df.sparkSession),
    )


def is_hot_key(key: str, skewed_keys: HotKeys) -> str:
    """Build a null-safe SQL predicate for `key` being in `skewed_keys`, which must not be empty."""
    return f"coalesce({key} IN ({literals(skewed_keys)}), {key} IS NULL AND {literal(None in skewed_keys)})"


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    skewed_keys: HotKeys | None = None,
) -> DataFrame:
    """Run `left_df.join(right_df, on, how)`, salting for left-side skew in the first join key.

    Pass `skewed_keys` if they are cheaper to obtain than by evaluating `left_df`. An estimate is
    enough, since it never changes the result. Right joins support only a single join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") and (how, len(on)) != (
        "right",
        1,
    ):
        raise ValueError(
            f"a {how} join on {on} would return the copies made of its right side"
        )
    key = on[0]
    skewed_keys = hot_keys(left_df, key) if skewed_keys is None else skewed_keys
    if skewed_keys and how == "right":
        skewed_keys = _filter_present_hot_keys(left_df, key, skewed_keys)
    if not skewed_keys:
        return left_df.join(right_df, list(on), how)
    salted_df, replicated_df = salt_join_inputs(left_df, right_df, key, skewed_keys)
    if how != "right":
        return salted_df.join(replicated_df, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)
    # A non-null hot key matches in at least one salt bucket, so drop its unmatched replicas.
    joined_df = derive(salted_df, _matched="true").join(
        replicated_df, [key, SALT_COLUMN], how
    )
    keep_condition = f"_matched OR {key} IS NULL OR NOT {is_hot_key(key, skewed_keys)}"
    return joined_df.filter(keep_condition).drop(SALT_COLUMN, "_matched")


def salt_join_inputs(
    left_df: DataFrame, right_df: DataFrame, key: str, skewed_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both inputs, for use as a join key alongside `key`.

    Rows in `left_df` are assigned to salt buckets by a content hash, which is deterministic across
    task retries. Rows in `right_df` are replicated to every bucket of their key.
    """
    map_args = literals(
        item for entry in skewed_keys.items() if entry[0] is not None for item in entry
    )
    num_buckets_expr = "1"
    if map_args:
        num_buckets_expr = f"if({is_hot_key(key, skewed_keys)}, coalesce(try_element_at(map({map_args}), {key}), 1), 1)"
    # Null keys never match, so they can be salted without replicating right-side rows.
    left_num_buckets_expr = (
        f"if({key} IS NULL, {skewed_keys.get(None, 1)}, {num_buckets_expr})"
    )
    return (
        derive(
            left_df, **{SALT_COLUMN: f"int(pmod(xxhash64(*), {left_num_buckets_expr}))"}
        ),
        derive(
            right_df, **{SALT_COLUMN: f"explode(sequence(0, {num_buckets_expr} - 1))"}
        ),
    )


def _pieces(counts_df: DataFrame, rows_per_bucket: int) -> HotKeys:
    """Return the number of buckets for each key whose `seen` count exceeds `rows_per_bucket`."""
    hot_keys_df = counts_df.filter(f"seen > {rows_per_bucket}")
    top_keys = hot_keys_df.orderBy(desc("seen")).limit(_MAX_HOT_KEYS).collect()
    # Allow more buckets than shuffle partitions to even out the load from hash collisions.
    max_buckets = 4 * get_shuffle_partitions(counts_df.sparkSession)
    return {
        value: min(math.ceil(count / rows_per_bucket), max_buckets)
        for value, count in top_keys
    }


def _filter_present_hot_keys(df: DataFrame, key: str, skewed_keys: HotKeys) -> HotKeys:
    """Return only the hot keys that are present in `df`."""
    present_keys = (
        df.select(key).filter(is_hot_key(key, skewed_keys)).distinct().collect()
    )
    return {value: skewed_keys[value] for (value,) in present_keys}
