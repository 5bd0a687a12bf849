"""DataFrame helpers that take SQL expressions and use keyword names as column aliases."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from funnelworks.functions.sqltext import Scalar, identifier, literals


def project(rows: DataFrame, /, *kept: str, **named_exprs: str) -> DataFrame:
    """Select the `kept` expressions, followed by one aliased column per keyword."""
    return rows.selectExpr(*kept, *alias_expressions(named_exprs))


def derive(rows: DataFrame, /, **named_exprs: str) -> DataFrame:
    """Add or replace one column per keyword. Replaced columns keep their position."""
    return rows.withColumns({name: expr(sql) for name, sql in named_exprs.items()})


def summarize(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by the `keys` expressions and compute one named aggregate per keyword."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, alias_expressions(measures)))


def summarize_by_id(
    rows: DataFrame, id_column: str, /, *keys: str, **measures: str
) -> DataFrame:
    """Run `summarize` by id, optimized for string- or struct-valued aggregates.

    Spark uses sort-based aggregation for these, and its fast prefix comparison covers only a key's
    first eight bytes. CRM ids share a prefix, so the id's hash is used as the leading group key.
    """
    hash_expr = f"xxhash64({id_column}) AS _id_hash"
    return summarize(rows, hash_expr, id_column, *keys, **measures).drop("_id_hash")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by aligns relations in one shuffle. Unlike a full outer join, it
    matches null keys and partially aggregates before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_grand_totals(groups: DataFrame, /, **measures: str) -> DataFrame:
    """Add global aggregates to every row. Use only on results with a small, fixed row count."""
    totals = summarize(groups, _groups="collect_list(struct(*))", **measures)
    return totals.selectExpr("inline(_groups)", *map(identifier, measures))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], /, **schema: str
) -> DataFrame:
    """Create a local relation from a few rows. Keywords map column names to SQL types."""
    values = ", ".join(f"({literals(row)})" for row in rows)
    columns = alias_expressions(
        {name: f"CAST({identifier(name)} AS {dtype})" for name, dtype in schema.items()}
    )
    placeholder = f"({literals([None] * len(schema))})"
    relation = spark.sql(
        f"SELECT {', '.join(columns)} "
        f"FROM VALUES {values or placeholder} AS given({', '.join(map(identifier, schema))})"
    )
    return relation if values else relation.limit(0)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each SQL expression with its key."""
    return [f"{sql} AS {identifier(name)}" for name, sql in expressions.items()]


def build_sum_measures(*columns: str) -> dict[str, str]:
    """Map each column name to a sum expression that returns 0 when all values are null."""
    return {column: f"coalesce(sum({column}), 0)" for column in columns}
