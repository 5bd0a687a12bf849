"""Full warehouse refresh, with support for resuming an interrupted run."""

import logging
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lists import register_list_cleaner
from funnelworks.functions.sqltext import literal
from funnelworks.operators.frames import (
    create_literal_df,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.plans.model import (
    LAYERS,
    LEAD_AND_SPEND_TABLES,
    TABLES,
    Model,
    Source,
    open_model,
)
from funnelworks.plans.parallel import run_concurrently
from funnelworks.plans.views import VIEWS, publish_view, publish_views
from funnelworks.quality.checks import qa_report
from funnelworks.quality.dates import require_valid_dates
from funnelworks.settings import REPORTING_PERIOD, Period
from funnelworks.sources.schemas import EXTRACTS
from funnelworks.sources.store import Store

log = logging.getLogger(__name__)

QA_TABLE = "qa_report"

# Relations that contain keyword groups, mapped to their group column and primary measure.
_GROUPED_RELATIONS = {
    "dim_channel": ("channel_group", "NULL"),
    "dim_reason": ("reason_group", "NULL"),
    "fact_opportunity": ("loss_reason_group", "NULL"),
    "funnel_daily": ("channel_group", "demos_held"),
    "funnel_monthly": ("channel_group", "demos_held"),
    "period_wins_by_source": ("channel_group", "wins"),
    "period_loss_reasons": ("loss_reason_group", "closed_lost"),
    "cac_ltv": ("channel_group", "wins"),
}


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period: Period = REPORTING_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all 14 tables from the raw extracts, publish the five views and run the QA checks.

    Returns each relation's kind and current row count. The QA counts are logged and stored as
    `qa_report`. With `strict`, unparseable dates are quarantined and fail the run before any table
    is overwritten.
    """
    model = open_model(spark, source, strict)
    store = Store(spark, target)
    build_tables(model, store)
    _publish_and_run_qa(model, store, period)
    kinds = {**dict.fromkeys(TABLES, "table"), **dict.fromkeys(VIEWS, "view")}
    return _with_row_counts(
        create_literal_df(spark, kinds.items(), relation="STRING", kind="STRING")
    )


def resume_refresh(
    spark: SparkSession,
    source: Source,
    target: str,
    period: Period = REPORTING_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Resume an interrupted refresh, building only the tables that it did not complete.

    Returns each relation's row count and the number of the run that built it.
    """
    model = open_model(spark, source, strict)
    store = Store(spark, target)
    run_number = build_tables(model, store, resume=True)
    _publish_and_run_qa(model, store, period)
    run_numbers = {
        **{table: store.note(table)["run"] for table in TABLES},
        **dict.fromkeys(VIEWS, run_number),
    }
    relations_df = create_literal_df(
        spark, run_numbers.items(), relation="STRING", built_in_run="INT"
    )
    return _with_row_counts(relations_df)


def refresh_with_rule_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period: Period = REPORTING_PERIOD,
    rules_from: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse, classifying sources and loss reasons by the rule table only.

    `keyword_rules` is read from the source `rules_from` if given, otherwise from `source`. Returns
    the row count and primary measure total per group for each relation that contains groups.
    """
    rules_df = Model(spark, rules_from).raw("keyword_rules") if rules_from else None
    model = open_model(spark, source).with_rule_table(rules_df)
    store = Store(spark, target)
    build_tables(model, store)
    _publish_and_run_qa(model, store, period)
    relation_dfs = (
        project(
            spark.table(name),
            relation=literal(name),
            group_name=group_column,
            total=measure,
        )
        for name, (group_column, measure) in _GROUPED_RELATIONS.items()
    )
    return summarize(
        union_by_name(*relation_dfs),
        "relation",
        "group_name",
        row_count="count(*)",
        total="sum(total)",
    )


def build_tables(
    model: Model,
    store: Store,
    through: str = "marts",
    resume: bool = False,
    shared: Store | None = None,
) -> int:
    """Build and store the layers up to and including `through`, and return the run number.

    Each layer reads the stored output of earlier layers. A table's commit metadata records the run
    number and a hash of that run's inputs. With `resume`, tables already built from the same inputs
    are skipped. A partially written table has no such commit, and a table built from different
    extracts or rules has a different hash.

    Builds from several opportunity extracts can use one `shared` store. The lead and spend tables
    are then linked from that store, and are only built there if it does not already have them for
    the same leads and expense sheets.
    """
    layers = list(LAYERS.values())[: list(LAYERS).index(through) + 1]
    model = replace(model, warehouse=None)
    # Validate every extract's schema before modifying any table.
    run_concurrently(model.spark, model.raw, EXTRACTS)
    if model.strict:
        require_valid_dates(model, store)

    previous_metadata = {table: store.note(table) for table in TABLES}
    run_number = 1 + max(
        metadata.get("run", 0) for metadata in previous_metadata.values()
    )
    fingerprints = {table: model.stamp(table) for table in EXTRACTS}
    shared_fingerprints = [
        fingerprint
        for table, fingerprint in fingerprints.items()
        if table != "opportunities"
    ]
    metadata = {
        "run": run_number,
        "inputs": _hash_inputs(model, list(fingerprints.values())),
        "shared_inputs": _hash_inputs(model, shared_fingerprints),
    }
    built_tables: dict[str, DataFrame] = {}

    def write_table(table: str, target_store: Store) -> DataFrame:
        log.info("Building %s", table)
        df = model.using(**built_tables).derive(table)
        return target_store.replace(table, df, note=metadata)

    def build_or_reuse_table(table: str) -> DataFrame:
        if resume and previous_metadata[table].get("inputs") == metadata["inputs"]:
            log.info("Keeping %s from run %d", table, previous_metadata[table]["run"])
            return store.read(table)
        if shared is None or table not in LEAD_AND_SPEND_TABLES:
            return write_table(table, store)
        if shared.note(table).get("shared_inputs") != metadata["shared_inputs"]:
            write_table(table, shared)
        return store.link(table, shared, note=metadata)

    for layer in layers:
        built_tables.update(run_concurrently(model.spark, build_or_reuse_table, layer))
    return run_number


def register_warehouse(model: Model, period: Period = REPORTING_PERIOD) -> None:
    """Register all 19 relations and the list-cleaning function for SQL use in this session."""
    for table in TABLES:
        publish_view(model[table], table)
    publish_views(model, period)
    register_list_cleaner(model.spark)


def _publish_and_run_qa(model: Model, store: Store, period: Period) -> None:
    warehouse_model = replace(model, warehouse=store, given={})
    register_warehouse(warehouse_model, period)
    report_df = store.replace(QA_TABLE, qa_report(model.spark, warehouse_model))
    for check, violation_count in sorted(report_df.collect()):
        log.info("QA check %s: %d offending rows", check, violation_count)


def _hash_inputs(model: Model, fingerprints: list[str]) -> str:
    inputs = (
        str(model.source),
        fingerprints,
        model.channel_rules,
        model.reason_rules,
        model.value,
    )
    return sha256(repr(inputs).encode()).hexdigest()


def _with_row_counts(relations_df: DataFrame) -> DataFrame:
    """Add each published relation's row count to `relations_df`, computing them in one job."""
    counts_df = relations_df.sparkSession.sql(
        " UNION ALL ".join(
            f"SELECT {literal(name)} AS relation, 1 AS row_count FROM {name}"
            for name in (*TABLES, *VIEWS)
        )
    )
    detail_aggs = {
        column: f"max({column})"
        for column in relations_df.columns
        if column != "relation"
    }
    return summarize(
        union_by_name(relations_df, counts_df),
        "relation",
        **detail_aggs,
        **build_sum_measures("row_count"),
    )
