"""Window functions over a key's ordered rows, for keys that may be too large for one task.

A window shuffles all rows of a key to one task. `partition_into_slices` instead range-partitions
hot keys into consecutive slices, and `with_window_columns` evaluates the window per slice and
propagates boundary values and totals between slices. Without hot keys this is a regular window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.operators.skew import HotKeys, is_hot_key, get_shuffle_partitions
from funnelworks.sources.scratch import materialize

_SLICE_COLUMN = "_slice"

# Limits the size of the broadcast boundary table, which has one row per slice.
_MAX_SLICES = 100_000


def partition_into_slices(
    df: DataFrame, key: str, order_by: Sequence[str], skewed_keys: HotKeys
) -> DataFrame:
    """Range-partition the rows of hot keys for one or more `with_window_columns` calls.

    The `order_by` columns must be unique within a key. Between calls, rows may be filtered and
    columns added, but no columns may be dropped.
    """
    if not skewed_keys:
        return df
    hot_key_condition = is_hot_key(key, skewed_keys)
    sliced_df = _assign_range_ids(
        df.filter(hot_key_condition), [key, *order_by], sum(skewed_keys.values())
    )
    return union_by_name(df.filter(f"NOT {hot_key_condition}"), sliced_df)


def with_window_columns(
    df: DataFrame, key: str, order_by: Sequence[str], *, value: str, weight: str = "1"
) -> DataFrame:
    """Add lag, lead, running sum and total columns per `key`, ordered by `order_by`.

    `previous` and `following` are the lag and lead of `value`. Null marks a key's first or last
    row, so `value` itself must never be null. `running` is the sum of `weight` up to and including
    the current row, and `total` is its sum over the key.
    """
    if _SLICE_COLUMN not in df.columns:
        return derive(df, **_build_window_expressions([key], order_by, value, weight))

    sort_key = f"struct({', '.join(order_by)})"
    slice_stats_df = summarize(
        df.filter(f"{_SLICE_COLUMN} IS NOT NULL"),
        key,
        _SLICE_COLUMN,
        head=f"min_by({value}, {sort_key})",
        tail=f"max_by({value}, {sort_key})",
        weight=f"sum({weight})",
    )
    over_clause = f"OVER (PARTITION BY {key} ORDER BY {_SLICE_COLUMN})"
    boundaries_df = project(
        slice_stats_df,
        _edge=f"""named_struct(
            'key', {key},
            'slice', {_SLICE_COLUMN},
            'previous', lag(tail) {over_clause},
            'following', lead(head) {over_clause},
            'before', sum(weight) {over_clause} - weight,
            'total', sum(weight) OVER (PARTITION BY {key}))""",
    )
    windowed_df = derive(
        df, **_build_window_expressions([key, _SLICE_COLUMN], order_by, value, weight)
    )
    join_condition = expr(f"{key} <=> _edge.key AND {_SLICE_COLUMN} = _edge.slice")
    return derive(
        windowed_df.join(broadcast(boundaries_df), join_condition, "left"),
        previous="coalesce(previous, _edge.previous)",
        following="coalesce(following, _edge.following)",
        running="running + coalesce(_edge.before, 0)",
        total="coalesce(_edge.total, total)",
    ).drop("_edge")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add `running` and `total` over the entire DataFrame without a single-partition sort."""
    keyed_df = derive(df, _table="0")
    sliced_df = _assign_range_ids(
        keyed_df, order_by, get_shuffle_partitions(df.sparkSession)
    )
    windowed_df = with_window_columns(
        sliced_df, "_table", order_by, value="_table", weight=weight
    )
    return windowed_df.selectExpr(*df.columns, "running", "total")


def _assign_range_ids(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Assign range partition ids and materialize them, since sampled boundaries can vary."""
    partitioned_df = df.repartitionByRange(min(num_partitions, _MAX_SLICES), *order_by)
    return materialize(
        derive(partitioned_df, **{_SLICE_COLUMN: "spark_partition_id()"})
    )


def _build_window_expressions(
    partition_by: Sequence[str], order_by: Sequence[str], value: str, weight: str
) -> dict[str, str]:
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    frame_prefix = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return {
        "previous": f"lag({value}) OVER ({window})",
        "following": f"lead({value}) OVER ({window})",
        "running": f"sum({weight}) OVER ({frame_prefix} CURRENT ROW)",
        "total": f"sum({weight}) OVER ({frame_prefix} UNBOUNDED FOLLOWING)",
    }
