"""Streaming counterparts of the batch tables, built from the same operators.

No stream has a watermark, so late rows are always counted and late duplicates always detected.
Once all files are processed, each table therefore equals its batch version, regardless of
micro-batch boundaries and restarts. Keyword rules are applied to each micro-batch, not to the
stream, so a rule table of any size works as it does in a batch job.

Each job processes the files that have arrived since its last run into `target` and returns the
table. If `every` is set to a trigger interval such as "5 minutes", it keeps polling for new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.keywords import Rules
from funnelworks.functions.lifecycle import (
    CLOSE_MONTH,
    NO_SHOW_WITH_DEMO_TIME,
    START_BEFORE_CREATED,
    WON_STAGE,
)
from funnelworks.functions.parsing import label
from funnelworks.functions.sqltext import literal
from funnelworks.operators import changes, economics, funnels, staging, star
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.operators.rule_table import RuleTable
from funnelworks.operators.rules import with_channel_group
from funnelworks.operators.skew import HotKeys, salted_join
from funnelworks.plans.maintenance import upsert_deals
from funnelworks.plans.model import Source, open_model
from funnelworks.sources.scratch import materialize
from funnelworks.sources.store import CommitMetadata, Store
from funnelworks.streaming.arrivals import StagedStreams, deduplicate_stream
from funnelworks.streaming.sinks import (
    LiveTable,
    create_totals_table,
    create_append_table,
)

_CURRENT_COLUMNS = (*changes.MERGED_COLUMNS, "changed_at")

# Columns used to derive the funnel steps and QA findings.
_LIFECYCLE_COLUMNS = (
    "stage_name",
    "lost_reason",
    "created_date",
    "demo_set_date",
    "demo_held_date",
    "opp_start_date",
)


def build_feed_deliveries(feed_df: DataFrame, hot_change_ids: HotKeys) -> DataFrame:
    """Return a date-only (`dt`) row per raw delivery, plus a detailed row per distinct change."""
    typed_df = derive(
        star.with_types_and_dates(staging.parse_opportunities(feed_df)),
        dt="date(changed_at)",
    )
    details_df = typed_df.select(
        "dt",
        "change_id",
        "changed_at",
        "received_at",
        "is_deleted",
        *_LIFECYCLE_COLUMNS,
    )
    deduped_df = deduplicate_stream(details_df, "change_id", hot_change_ids)
    return union_by_name(
        project(typed_df, "dt", is_change="false"), derive(deduped_df, is_change="true")
    )


def feed_quality(deliveries: DataFrame, rules: Rules | RuleTable) -> DataFrame:
    """Aggregate `build_feed_deliveries` output into daily volume, lateness and QA counts."""
    return summarize(
        star.with_reason_group(deliveries, rules),
        "dt",
        deliveries="count_if(NOT is_change)",
        changes="count_if(is_change)",
        deletions="count_if(is_deleted)",
        late_changes="count_if(received_at - changed_at > INTERVAL 24 HOURS)",
        rows_time_but_no_demo=f"count_if(NOT is_deleted AND {NO_SHOW_WITH_DEMO_TIME})",
        opp_start_lt_created=f"count_if(NOT is_deleted AND {START_BEFORE_CREATED})",
    )


def stream_stg_leads(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming leads, and append them to the staging table."""
    streams = StagedStreams(
        open_model(spark, source), Store(spark, target), "live_stg_leads"
    )
    return create_append_table(streams.table, streams.leads()).run(
        streams.store.root, every
    )


def stream_funnel_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the daily funnel incrementally by adding each micro-batch's counts."""
    model = open_model(spark, source)
    streams = StagedStreams(model, Store(spark, target), "live_funnel_daily")
    deals_df = streams.opportunities().select("source_channel", *_LIFECYCLE_COLUMNS)

    def aggregate_funnel(batch: DataFrame) -> DataFrame:
        classified_df = star.with_reason_group(batch, model.reason_rules)
        return funnels.funnel_daily(
            with_channel_group(classified_df, model.channel_rules)
        )

    live_table = create_totals_table(
        streams.table, deals_df, aggregate_funnel, "dt", "channel_group"
    )
    return live_table.run(streams.store.root, every)


def stream_won_deal_value(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a won deal's value for each of its leads as soon as both have arrived.

    Streaming state is used only for deduplication. Both join sides are persisted in tables, and
    each batch is joined to them with its own hot keys salted, which handles skew that appears late.
    """
    streams = StagedStreams(
        open_model(spark, source), Store(spark, target), "live_won_deal_value"
    )
    # Filter both sides first to keep rows that can never match out of the state store.
    linked_leads_df = streams.leads(where="converted_opportunity_id IS NOT NULL")
    wins_df = streams.opportunities(
        where=f"{label('stage_name')} = {literal(WON_STAGE)}"
    )
    combined_df = union_by_name(
        derive(economics.get_linked_leads(linked_leads_df), side="'leads'"),
        project(
            wins_df,
            "opportunity_id",
            "source_channel",
            month=CLOSE_MONTH,
            side="'wins'",
        ),
    )
    value_model = streams.model.value
    rules = streams.model.channel_rules

    def append_pairs(
        store: Store, table: str, batch: DataFrame, note: CommitMetadata
    ) -> None:
        pairs_df = _join_batch_incrementally(
            store, table, with_channel_group(materialize(batch), rules), note
        )
        store.append(
            table, economics.compute_pair_values(pairs_df, value_model), note=note
        )

    schema = economics.compute_pair_values(
        with_channel_group(combined_df), value_model
    ).schema
    live_table = LiveTable(streams.table, combined_df, "append", append_pairs, schema)
    return live_table.run(streams.store.root, every)


def stream_current_opportunities(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest state of each changed deal from an out-of-order change feed.

    Streaming state retains tombstones, so a late update cannot restore a deleted deal.
    """
    model = open_model(spark, source)
    latest_df = changes.get_latest_raw_changes(
        model.extracts.stream("opportunity_changes")
    )

    def upsert_batch(
        store: Store, table: str, batch: DataFrame, note: CommitMetadata
    ) -> None:
        deals_df = materialize(
            changes.to_fact_rows(materialize(batch), model.reason_rules)
        )
        # The table has one row per deal, so there are no hot keys.
        upsert_deals(store, table, deals_df, _CURRENT_COLUMNS, {}, note)

    schema = changes.to_fact_rows(latest_df).select(*_CURRENT_COLUMNS).schema
    return LiveTable(
        "live_opportunities", latest_df, "update", upsert_batch, schema
    ).run(target, every)


def stream_feed_quality(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of the change feed's duplicates, late arrivals and QA findings."""
    model = open_model(spark, source)
    streams = StagedStreams(model, Store(spark, target), "live_feed_quality")
    hot_change_ids = streams.hot("opportunity_changes", "change_id")
    deliveries = build_feed_deliveries(
        model.extracts.stream("opportunity_changes"), hot_change_ids
    )
    aggregate_quality = partial(feed_quality, rules=model.reason_rules)
    return create_totals_table(streams.table, deliveries, aggregate_quality, "dt").run(
        streams.store.root, every
    )


def _join_batch_incrementally(
    store: Store, table: str, batch: DataFrame, note: CommitMetadata
) -> DataFrame:
    """Persist the batch's leads and wins, and join each to all rows so far on the other side."""
    batch_id = note["batch"]

    def persist_join_side(side: str, *columns: str) -> tuple[DataFrame, DataFrame]:
        side_table = f"{table}_{side}"
        new_df = batch.filter(f"side = '{side}'").select("opportunity_id", *columns)
        tagged_df = derive(new_df, batch=f"{batch_id}L")
        store.create(side_table, tagged_df.schema)
        # Keep the append idempotent: a batch replayed after a failure may already be stored.
        if store.note(side_table).get("batch", -1) < batch_id and not new_df.isEmpty():
            store.append(side_table, tagged_df, note=note)
        return new_df, store.read(side_table).filter(f"batch < {batch_id}").drop(
            "batch"
        )

    new_leads_df, existing_leads_df = persist_join_side(
        "leads", "lead_id", "predicted_sales"
    )
    new_wins_df, existing_wins_df = persist_join_side("wins", "month", "channel_group")
    return union_by_name(
        salted_join(
            new_leads_df,
            union_by_name(existing_wins_df, new_wins_df),
            ["opportunity_id"],
            "inner",
        ),
        salted_join(existing_leads_df, new_wins_df, ["opportunity_id"], "inner"),
    )
