"""Ranking within groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelworks.operators.frames import derive, project, summarize
from funnelworks.operators.skew import get_shuffle_partitions
from funnelworks.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows per group by the SQL ordering `order_by`, numbered in `rank_column`.

    For small `n`, Spark applies the group limit in each task before the shuffle. For larger `n`,
    groups are first split into hash buckets and limited per bucket, to the same effect.
    """

    def select_top_n(
        candidates_df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
        return derive(candidates_df, **{rank_column: row_number_expr}).filter(
            f"{rank_column} <= {n:d}"
        )

    spark = df.sparkSession
    if n >= int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salted_df = derive(
            df, _piece=f"pmod(xxhash64(*), {get_shuffle_partitions(spark)})"
        )
        df = select_top_n(salted_df, [*group_columns, "_piece"]).drop(
            "_piece", rank_column
        )
    return select_top_n(df, group_columns)


def with_rank_by_count(
    df: DataFrame, group_column: str, count_column: str, rank_column: str
) -> DataFrame:
    """Add `rank_column`: 1 plus the number of rows in the same non-null group with a higher count.

    Counts have low cardinality, so the window runs over their histogram instead of all rows.
    """
    df = materialize(df)
    histogram_df = summarize(df, group_column, count_column, tied="count(*)")
    preceding_count_expr = f"sum(tied) OVER (PARTITION BY {group_column} ORDER BY {count_column} DESC) - tied"
    ranks_df = project(
        histogram_df,
        group_column,
        count_column,
        **{rank_column: f"int(1 + {preceding_count_expr})"},
    )
    return df.join(ranks_df, [group_column, count_column]).selectExpr(
        *df.columns, rank_column
    )
