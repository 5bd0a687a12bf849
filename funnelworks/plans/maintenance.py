"""Incremental maintenance of stored tables from the CRM's change feed.

Each job first creates the table it maintains if it does not exist in the target. All jobs are
idempotent: rerunning after a failure or replaying processed changes gives the same result.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import START_MONTH
from funnelworks.functions.parsing import label
from funnelworks.functions.sqltext import literal, literals
from funnelworks.operators import changes, funnels
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.operators.funnels import FUNNEL_STEPS
from funnelworks.operators.rules import classify_by_keywords, with_channel_group
from funnelworks.operators.skew import HotKeys, hot_keys, salted_join
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.plans.parallel import run_concurrently
from funnelworks.settings import FEED_END_DATE, Period
from funnelworks.sources.layouts import FUNNEL_MONTH
from funnelworks.sources.schemas import LATER_OPPORTUNITIES
from funnelworks.sources.scratch import materialize
from funnelworks.sources.store import CommitMetadata, Store

APPLIED_CHANGES = "applied_changes"
FUNNEL_LEDGER = "funnel_ledger"

_BATCH_STARTS = (datetime(2024, 11, 1), datetime(2024, 12, 1))
_BACKFILL_MONTHS = Period(date(2024, 7, 1), date(2024, 12, 31))
_LATER_EXTRACT_TIME = datetime.combine(FEED_END_DATE, time(23, 59, 59))


def merge_opportunity_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored opportunity fact.

    Returns the merged fact, with a null `change_id` on unchanged rows. Changes are logged first so
    that late-arriving older changes cannot overwrite them, and the fact's commit metadata records
    the last log entry applied. Only new feed files are read, and only fact files that contain a
    changed deal are rewritten.
    """
    model = open_model(spark, source)
    store = Store(spark, target)
    fact_table = "fact_opportunity"
    if not store.exists(fact_table):
        store.replace(fact_table, model[fact_table])
    last_applied = store.note(fact_table).get("log_entries", 0)
    last_logged = _append_change_log(model, store, anew=not last_applied)
    if last_applied < last_logged:
        pending_df = changes.get_latest_per_deal(
            store.read(APPLIED_CHANGES).filter(f"entry > {last_applied}")
        )
        hot_ids = hot_keys(store.read(fact_table), "opportunity_id")
        metadata = {"log_entries": last_logged}
        upsert_deals(
            store,
            fact_table,
            materialize(pending_df),
            changes.MERGED_COLUMNS,
            hot_ids,
            metadata,
        )
    return store.read(fact_table)


def _append_change_log(model: Model, store: Store, anew: bool) -> int:
    """Append any new changes to the log as one numbered entry and return the last entry number."""
    state = {"entries": 0, "feed": []} if anew else store.note(APPLIED_CHANGES)
    increment = model.extracts.unseen("opportunity_changes", state["feed"])
    next_state = {"entries": state["entries"] + 1, "feed": increment.stamps}
    latest_df = changes.get_latest_changes(increment.rows, model.reason_rules)
    entry_df = derive(latest_df, entry=literal(next_state["entries"]))
    if anew:
        store.replace(APPLIED_CHANGES, entry_df, note=next_state)
    elif increment.stamps != state["feed"]:
        unapplied_df = materialize(
            changes.filter_unapplied_changes(entry_df, store.read(APPLIED_CHANGES))
        )
        if unapplied_df.isEmpty():
            store.annotate(APPLIED_CHANGES, {**state, "feed": increment.stamps})
        else:
            store.append(APPLIED_CHANGES, unapplied_df, note=next_state)
    return store.note(APPLIED_CHANGES)["entries"]


def upsert_deals(
    store: Store,
    table: str,
    latest_df: DataFrame,
    columns: Sequence[str],
    hot_ids: HotKeys,
    metadata: CommitMetadata,
) -> None:
    """Apply the upserts and deletes in `latest_df` to the stored table in a single commit."""
    changed_ids_df = project(latest_df, "opportunity_id", outdated="true")
    store.replace_rows(
        table,
        lambda stored_df: salted_join(
            stored_df, changed_ids_df, ["opportunity_id"], "left", hot_ids
        ),
        latest_df.filter("NOT is_deleted").selectExpr(*columns),
        note=metadata,
    )


def incremental_funnel_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batch_starts: Sequence[datetime] = _BATCH_STARTS,
) -> DataFrame:
    """Incrementally update the stored daily funnel in batches, without rereading the extract.

    Only feed files that no previous run has fully processed are read. Their rows are split into
    batches by arrival time, with a new batch starting at each of `batch_starts`.
    """
    model = open_model(spark, source)
    store = Store(spark, target)
    init_funnel_ledger(model, store)
    processed_files = store.note(FUNNEL_LEDGER)["feed"]
    increment = model.extracts.unseen("opportunity_changes", processed_files)
    if increment.stamps != processed_files:
        feed_hash = sha256(repr(increment.stamps).encode()).hexdigest()
        for start, end in pairwise([None, *sorted(batch_starts), None]):
            bounds = [
                f"received_at {op} {literal(t)}"
                for op, t in ((">=", start), ("<", end))
                if t
            ]
            predicate = " AND ".join(bounds) or "true"
            apply_funnel_batch(
                model,
                store,
                f"{feed_hash} {predicate}",
                increment.rows.filter(predicate),
            )
        progress = {"batches": [], "feed": increment.stamps}
        store.annotate(FUNNEL_LEDGER, {**store.note(FUNNEL_LEDGER), **progress})
    return store.read("funnel_daily").drop("backfilled")


def init_funnel_ledger(model: Model, store: Store) -> None:
    """Initialize the daily funnel and its ledger of per-deal contributions, unless both exist."""
    if "ledger_batches" in store.note("funnel_daily"):
        return
    contributions_df = funnels.aggregate_funnel(
        model.opportunities(), "opportunity_id", "opp_start_date AS dt", "channel_group"
    )
    null_version = "CAST(NULL AS STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT>)"
    initial_df = derive(contributions_df, version=null_version, batch="0")
    ledger_df = store.replace(
        FUNNEL_LEDGER, initial_df, note={"booked": 0, "batches": [], "feed": []}
    )
    store.replace(
        "funnel_daily", changes.sum_funnel_parts(ledger_df), note={"ledger_batches": 0}
    )


def apply_funnel_batch(
    model: Model, store: Store, batch_id: str, batch_df: DataFrame
) -> None:
    """Record a batch of raw changes in the ledger and apply its entries to the funnel.

    Each table commits its progress atomically with its data, so a failure between the two commits
    loses no changes and a retry does not double-count them.
    """
    state = store.note(FUNNEL_LEDGER)
    if batch_id not in state["batches"] and not batch_df.isEmpty():
        state = {
            **state,
            "booked": state["booked"] + 1,
            "batches": [*state["batches"], batch_id],
        }
        latest_df = changes.get_latest_changes(batch_df, model.reason_rules)
        entries_df = changes.compute_ledger_corrections(
            store.read(FUNNEL_LEDGER),
            with_channel_group(latest_df, model.channel_rules),
        )
        store.append(
            FUNNEL_LEDGER,
            derive(entries_df, batch=literal(state["booked"])),
            note=state,
        )
    if store.note("funnel_daily")["ledger_batches"] < state["booked"]:
        _apply_pending_ledger_entries(store, state["booked"])


def _apply_pending_ledger_entries(store: Store, last_batch: int) -> None:
    """Apply pending ledger entries to the funnel, rewriting only the affected months.

    Backfilled months may already include those changes, so they are recomputed from the ledger.
    """
    metadata = store.note("funnel_daily")
    backfill_predicates = [
        Period.parse(period).covers(FUNNEL_MONTH)
        for period in metadata.get("backfills", [])
    ]
    is_backfilled = f"({' OR '.join(['false', *backfill_predicates])}) IS TRUE"
    entries_df = store.read(FUNNEL_LEDGER).filter(
        f"batch > {metadata['ledger_batches']} OR {is_backfilled}"
    )
    month_expr = f"coalesce(string({FUNNEL_MONTH}), '')"
    months = [
        month for (month,) in entries_df.selectExpr(month_expr).distinct().collect()
    ]
    is_affected = f"{month_expr} IN ({literals([*months, None])})"
    existing_df = store.read("funnel_daily").filter(
        f"{is_affected} AND NOT ({is_backfilled})"
    )
    store.replace_rows(
        "funnel_daily",
        lambda stored_df: derive(
            stored_df, outdated=f"{is_affected} OR {is_backfilled}"
        ),
        changes.sum_funnel_parts(existing_df, entries_df),
        note={"ledger_batches": last_batch},
    )


def extend_dimensions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append new source and reason values from the change feed to their dimensions.

    Returns both dimensions. `added_at` is the first arrival time of an appended value, else null.
    """
    model = open_model(spark, source)
    store = Store(spark, target)
    upserts_df = model.raw("opportunity_changes").filter("NOT is_deleted")
    dimensions = {
        "channel": (
            model["dim_channel"],
            "how_did_you_hear_about_us_c",
            model.channel_rules,
        ),
        "reason": (model["dim_reason"], "lost_reason_c", model.reason_rules),
    }

    def extend_dimension(rule_set: str) -> DataFrame:
        initial_df, raw_column, rules = dimensions[rule_set]
        table = f"dim_{rule_set}"
        key_column = f"{rule_set}_key"
        group_column = f"{rule_set}_group"
        existing_df = (
            store.read(table)
            if store.exists(table)
            else store.replace(table, initial_df)
        )
        non_null_df = upserts_df.filter(f"{raw_column} IS NOT NULL")
        feed_keys_df = summarize(
            non_null_df,
            f"{label(raw_column)} AS {key_column}",
            added_at="min(received_at)",
        )
        new_keys_df = feed_keys_df.join(existing_df, key_column, "left_anti")
        store.append(
            table, classify_by_keywords(new_keys_df, key_column, rules, group_column)
        )
        return project(
            store.read(table),
            rule_set=literal(rule_set),
            text_key=key_column,
            group_name=group_column,
            added_at="added_at",
        )

    return union_by_name(
        *run_concurrently(spark, extend_dimension, dimensions).values()
    )


def backfill_funnel_months(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period: Period = _BACKFILL_MONTHS,
) -> DataFrame:
    """Fully recompute every month that overlaps `period`, with all changes applied.

    The funnel is partitioned by month, so the files and metrics of other months are unchanged.
    Returns the stored funnel, with the recomputed rows flagged as `backfilled`.
    """
    model = open_model(spark, source)
    store = Store(spark, target)
    table = "funnel_daily"
    if not store.exists(table):
        store.replace(table, model[table])
    months = Period(period.start.replace(day=1), period.end)
    recomputed_df = funnels.funnel_daily(
        _get_merged_opportunities(model).filter(months.covers(START_MONTH))
    )
    # Keep the incremental state, but drop the input hash so a resumed rebuild won't skip the table.
    metadata = {
        key: value for key, value in store.note(table).items() if key != "inputs"
    }
    store.replace_rows(
        table,
        lambda stored_df: derive(stored_df, outdated=months.covers(FUNNEL_MONTH)),
        derive(recomputed_df, backfilled="true"),
        note={
            **metadata,
            "backfills": sorted({*metadata.get("backfills", []), str(months)}),
        },
    )
    return derive(store.read(table), backfilled="backfilled IS TRUE")


def funnel_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly funnel metrics restated by the change feed, with their deltas."""
    model = open_model(spark, source)
    keys = ["month", "channel_group"]

    def compute_metrics(opportunities_df: DataFrame, value_column: str) -> DataFrame:
        return funnels.funnel_monthly(opportunities_df).unpivot(
            keys, FUNNEL_STEPS, "metric", value_column
        )

    combined_df = union_by_name(
        compute_metrics(model.opportunities(), "reported"),
        compute_metrics(_get_merged_opportunities(model), "restated"),
    )
    comparison_df = summarize(
        combined_df, *keys, "metric", **build_sum_measures("reported", "restated")
    )
    return derive(comparison_df, delta="restated - reported").filter("delta <> 0")


def changes_between_extracts(
    spark: SparkSession,
    source: Source,
    earlier: str | None = None,
    taken_at: datetime = _LATER_EXTRACT_TIME,
) -> DataFrame:
    """Derive a change feed by diffing two full snapshots of the opportunities.

    This lets a CRM that only supports full exports drive the other jobs in this module. If the
    source `earlier` is given, its snapshot is compared with that of `source`. Otherwise, the
    initial and later snapshots of `source` are compared. `taken_at` is the time of the newer
    snapshot and is used as the timestamp of every change.
    """
    model = open_model(spark, source)
    previous_df = (Model(spark, earlier) if earlier else model).raw("opportunities")
    current_df = model.raw("opportunities" if earlier else LATER_OPPORTUNITIES)
    return changes.diff_snapshots(previous_df, current_df, taken_at)


def _get_merged_opportunities(model: Model) -> DataFrame:
    """The model's opportunities, with channel groups, as they are after all changes."""
    latest_df = changes.get_latest_changes(
        model.raw("opportunity_changes"), model.reason_rules
    )
    hot_ids = model.hot("opportunities", "opportunity_id")
    merged_df = changes.merge_changes(model["fact_opportunity"], latest_df, hot_ids)
    return with_channel_group(merged_df, model.channel_rules)
