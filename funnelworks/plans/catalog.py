"""Publish the warehouse to a catalog namespace so SQL and BI clients can query it by name.

Relations are Spark external Parquet tables and permanent views, so clients do not depend on this
library. Each load writes new files before updating the catalog and never deletes old ones, so
in-flight queries finish against the previous load.
"""

from collections.abc import Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import DEMO_HELD, DEMO_SET, LOST, START_MONTH, WON
from funnelworks.functions.sqltext import identifier, literal
from funnelworks.operators.frames import create_literal_df, alias_expressions
from funnelworks.operators.funnels import STEP_SUM_MEASURES
from funnelworks.plans.model import TABLES, Model, Source, open_model
from funnelworks.plans.refresh import build_tables
from funnelworks.plans.views import HEADLINE_METRICS, PERIOD_REPORTS, VIEWS
from funnelworks.settings import REPORTING_PERIOD, Period
from funnelworks.sources.layouts import PARTITION_COLUMN
from funnelworks.sources.schemas import LATER_OPPORTUNITIES
from funnelworks.sources.store import Store

# A second table over the opportunity fact files, exposing the start month as a partition column.
FACT_BY_MONTH = "fact_opportunity_by_month"

_RECURSIVE_LOOKUP_OPTIONS = "OPTIONS (recursiveFileLookup true)"

_STEP_COUNT_MEASURES = {
    "opp_created": "count(*)",
    "demos_set": f"count_if({DEMO_SET})",
    "demos_held": f"count_if({DEMO_HELD})",
    "closed_won": f"count_if({WON})",
    "closed_lost": f"count_if({LOST})",
}


def publish_warehouse_catalog(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    target: str | None = None,
    period: Period = REPORTING_PERIOD,
    extracts: Sequence[str] = ("opportunities", LATER_OPPORTUNITIES),
) -> DataFrame:
    """Build and publish the warehouse to a catalog namespace, once per opportunity extract.

    After each load, a new session queries all 19 relations by name. Returns each relation's kind,
    row count and, for views, headline metric total. The last load remains published. A new
    namespace is created if `namespace` is omitted, and a new directory if `target` is omitted.
    """
    model = open_model(spark, source)
    store = Store(spark, target)
    relation_stats = []
    namespace = namespace or f"funnelworks_{uuid4().hex}"
    for load_no, extract in enumerate(extracts, start=1):
        # The first load builds every table. Later loads reuse its lead and spend tables.
        shared_store = store if load_no > 1 else None
        load_catalog(
            model.reading(opportunities=extract), store, namespace, period, shared_store
        )
        relation_stats += [
            (load_no, *row) for row in read_catalog(spark.newSession(), namespace)
        ]
    column_types = {
        "relation": "STRING",
        "kind": "STRING",
        "row_count": "BIGINT",
        "total": "BIGINT",
    }
    return create_literal_df(spark, relation_stats, load_no="INT", **column_types)


def load_catalog(
    model: Model,
    store: Store,
    namespace: str,
    period: Period,
    shared_store: Store | None = None,
) -> None:
    """Rebuild all tables in `store` and publish them to `namespace` with the views for `period`.

    Lead and spend tables in `shared_store` are reused if they were built from the same inputs.
    """
    spark = model.spark
    quoted_ns = _quote_namespace(namespace)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted_ns} LOCATION {literal(store.root)}"
    )
    for entry in spark.catalog.listTables(quoted_ns):
        # Replacing a managed table would make Spark delete its files.
        if entry.tableType == "MANAGED" and entry.name in (*TABLES, FACT_BY_MONTH):
            raise ValueError(
                f"{namespace}.{entry.name} is a managed table of another job"
            )
    build_tables(model, store, shared=shared_store)

    def register_table(name: str, table: str, partitioned: bool = False) -> None:
        # Use a temporary name until partitions are recovered, so readers never see an empty table.
        temp_table = f"{quoted_ns}.{name}_{uuid4().hex}"
        layout_clause = (
            f"PARTITIONED BY ({PARTITION_COLUMN} DATE)"
            if partitioned
            else _RECURSIVE_LOOKUP_OPTIONS
        )
        spark.sql(
            f"CREATE TABLE {temp_table} ({store.read(table).schema.toDDL()}) USING parquet {layout_clause} "
            f"LOCATION {literal(store.folder.path(store.only_folder(table)))}"
        )
        if partitioned:
            spark.catalog.recoverPartitions(temp_table)
        spark.sql(f"DROP TABLE IF EXISTS {quoted_ns}.{name}")
        spark.sql(f"ALTER TABLE {temp_table} RENAME TO {quoted_ns}.{name}")

    for table in TABLES:
        register_table(table, table)
    register_table(FACT_BY_MONTH, "fact_opportunity", partitioned=True)
    for view, query in _build_view_queries(
        replace(model, warehouse=store), quoted_ns, period
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_ns}.{view} AS {query}")


def read_catalog(
    spark: SparkSession, namespace: str
) -> list[tuple[str, str, int, int | None]]:
    """Return each relation's name, kind, row count and headline metric total, using plain SQL."""
    quoted_ns = _quote_namespace(namespace)
    relations = (
        entry for entry in spark.catalog.listTables(quoted_ns) if not entry.isTemporary
    )
    kinds = {
        entry.name: "view" if entry.tableType == "VIEW" else "table"
        for entry in relations
    }
    # A single aggregation counts all tables in one stage. Empty tables produce no result row.
    union_sql = " UNION ALL ".join(
        f"SELECT {literal(table)} AS relation FROM {quoted_ns}.{table}"
        for table in TABLES
    )
    queries = [f"SELECT relation, count(*), NULL FROM ({union_sql}) GROUP BY relation"]
    queries += [
        f"SELECT {literal(view)}, count(*), coalesce(sum({column}), 0) FROM {quoted_ns}.{view}"
        for view, column in HEADLINE_METRICS.items()
    ]
    relation_stats = {
        name: stats for name, *stats in spark.sql(" UNION ALL ".join(queries)).collect()
    }
    return [
        (name, kinds[name], *relation_stats.get(name, (0, None)))
        for name in (*TABLES, *VIEWS)
    ]


def _build_view_queries(model: Model, quoted_ns: str, period: Period) -> dict[str, str]:
    """Build the SQL for the five views over the catalog tables, with the period bounds inlined.

    Opportunities are pre-aggregated by their text keys before dimension joins to avoid skew.
    """
    start = literal(period.start)
    end = literal(period.end)
    fact_table = f"{quoted_ns}.fact_opportunity"
    step_counts = ", ".join(alias_expressions(_STEP_COUNT_MEASURES))
    step_sums = ", ".join(alias_expressions(STEP_SUM_MEASURES))
    channel_join = f"LEFT JOIN {quoted_ns}.dim_channel ON source_channel = channel_key"
    input_queries = {
        "period_funnel": f"""
            SELECT opp_start_date AS dt, NULL AS leads, {step_counts} FROM {quoted_ns}.{FACT_BY_MONTH}
            WHERE {PARTITION_COLUMN} BETWEEN trunc({start}, 'month') AND {end} GROUP BY opp_start_date
            UNION ALL
            SELECT form_submission_date, 1{", NULL" * len(_STEP_COUNT_MEASURES)} FROM {quoted_ns}.fact_lead""",
        "period_wins_by_source": f"""
            SELECT * FROM (
                SELECT close_date AS dt, source_channel, count(*) AS wins
                FROM {fact_table} WHERE {WON} GROUP BY ALL)
            {channel_join}""",
        "period_loss_reasons": f"""
            SELECT *, losses * coalesce(texts, 1) AS closed_lost FROM (
                SELECT close_date AS dt, loss_reason_group, count(*) AS losses
                FROM {fact_table} WHERE {LOST} GROUP BY ALL)
            LEFT JOIN (SELECT reason_group, count(*) AS texts FROM {quoted_ns}.dim_reason GROUP BY ALL)
                ON loss_reason_group = reason_group""",
        "period_spend_cac": f"""
            SELECT month_date AS dt, total_spend, NULL AS wins FROM {quoted_ns}.fact_spend
            UNION ALL
            SELECT close_date, NULL, 1 FROM {fact_table} WHERE {WON}""",
    }
    monthly_query = f"""
        SELECT month, channel_group, {step_sums}
        FROM (SELECT {START_MONTH} AS month, source_channel, {step_counts} FROM {fact_table} GROUP BY ALL)
        {channel_join}
        GROUP BY ALL ORDER BY month NULLS LAST, channel_group NULLS LAST"""
    return {"funnel_monthly": monthly_query} | {
        view: PERIOD_REPORTS[view](model).as_sql(f"({query})", start, end)
        for view, query in input_queries.items()
    }


def _quote_namespace(namespace: str) -> str:
    return ".".join(map(identifier, namespace.split(".")))
