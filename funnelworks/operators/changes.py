"""Apply the CRM's change data capture (CDC) feed of upserts and deletes to the opportunity fact.

A deal's changes are ordered by `changed_at`, with ties going to the highest `change_id`.
Arrival time is ignored, and any change takes precedence over the extract.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from funnelworks.functions.keywords import REASON_RULES, Rules
from funnelworks.functions.sqltext import literal
from funnelworks.operators import staging, star
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    summarize_by_id,
)
from funnelworks.operators.funnels import (
    FUNNEL_STEPS,
    STEP_SUM_MEASURES,
    with_funnel_steps,
)
from funnelworks.operators.skew import HotKeys, salted_join

VERSION_EXPR = "struct(changed_at, change_id)"
MERGED_COLUMNS = (*star.OPPORTUNITY_FACT_COLUMNS, "change_id")

# The fact table does not use these columns.
_LONG_TEXT_COLUMNS = ("closed_lost_notes_c", "business_issue_c")


def to_fact_rows(changes: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """Parse and conform raw changes to the opportunity fact schema, keeping the CDC metadata."""
    conformed = star.conform_opportunities(staging.parse_opportunities(changes), rules)
    return conformed.selectExpr(
        *MERGED_COLUMNS, "changed_at", "received_at", "is_deleted"
    )


def get_latest_changes(changes: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """Return the latest change per deal, including deletes, in the `to_fact_rows` schema."""
    return to_fact_rows(get_latest_raw_changes(changes), rules)


def get_latest_raw_changes(changes: DataFrame) -> DataFrame:
    """Return the latest raw change per deal, with the columns required by `to_fact_rows`."""
    return get_latest_per_deal(changes.drop(*_LONG_TEXT_COLUMNS))


def get_latest_per_deal(changes: DataFrame) -> DataFrame:
    """Return the latest change for each deal.

    Uses an aggregation rather than a window, so a deal with many changes shuffles only one row
    per task. In a streaming query it keeps one state row per deal.
    """
    value_columns = ", ".join(
        name for name in changes.columns if name != "opportunity_id"
    )
    latest = summarize_by_id(
        changes,
        "opportunity_id",
        newest=f"max_by(struct({value_columns}), {VERSION_EXPR})",
    )
    return latest.selectExpr("opportunity_id", "newest.*")


def diff_snapshots(
    previous: DataFrame, current: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Build a change feed with one row per deal that differs between two raw snapshots.

    A deal missing from `current` becomes a delete. Any other changed deal becomes an upsert of
    one of its current rows, preferring new rows and breaking ties by the greatest column values.
    Rows with a null id cannot be tracked and are ignored.
    """
    value_columns = [name for name in current.columns if name != "opportunity_id"]
    combined = union_by_name(
        derive(previous, is_later="false"), derive(current, is_later="true")
    )
    distinct_rows = summarize(
        combined.filter("opportunity_id IS NOT NULL"),
        "opportunity_id",
        *value_columns,
        present="bool_or(is_later)",
        new="bool_and(is_later)",
    )
    deals = summarize_by_id(
        distinct_rows,
        "opportunity_id",
        differs="bool_or(new OR NOT present)",
        kept=f"max(struct(new, {', '.join(value_columns)})) FILTER (WHERE present)",
    )
    digest = f"md5(opportunity_id || {literal(snapshot_time.isoformat())})"
    return deals.filter("differs").selectExpr(
        f"bigint(conv(left({digest}, 15), 16, 10)) AS change_id",
        f"{literal(snapshot_time)} AS changed_at",
        f"{literal(snapshot_time)} AS received_at",
        "kept IS NULL AS is_deleted",
        "opportunity_id",
        *(f"kept.{name}" for name in value_columns),
    )


def filter_unapplied_changes(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the `latest` changes that are newer than every `applied` change for the same deal."""
    applied_versions = summarize_by_id(
        applied, "opportunity_id", applied=f"max({VERSION_EXPR})"
    )
    joined = latest.join(applied_versions, "opportunity_id", "left")
    return joined.filter(f"applied IS NULL OR {VERSION_EXPR} > applied").drop("applied")


def merge_changes(
    fact: DataFrame, latest: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Merge the `latest` changes into the fact table, applying upserts and deletes."""
    changed_ids = latest.select("opportunity_id")
    unchanged = salted_join(
        fact, changed_ids, ["opportunity_id"], "left_anti", hot_keys
    )
    return union_by_name(
        unchanged, latest.filter("NOT is_deleted").selectExpr(*MERGED_COLUMNS)
    )


def compute_ledger_corrections(ledger: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the entries that bring a funnel ledger up to date with the `latest` changes.

    A ledger entry records what one `version` of a deal contributes to the funnel steps for a day
    and channel group. When a change is newer than all of its deal's entries, their total is
    reversed and the new state is posted. A delete posts zeros as a tombstone, so older changes
    that arrive late are ignored. `latest` must include `channel_group`.
    """
    key_columns = ("opportunity_id", "dt", "channel_group")
    new_entries = project(
        derive(with_funnel_steps(latest), dt="opp_start_date"),
        *key_columns,
        **{step: f"bigint(if(is_deleted, 0, {step}))" for step in FUNNEL_STEPS},
        offered=VERSION_EXPR,
    )
    reversals = summarize_by_id(
        ledger.join(latest.select("opportunity_id"), "opportunity_id", "left_semi"),
        *key_columns,
        **{step: f"-{sum_expr}" for step, sum_expr in STEP_SUM_MEASURES.items()},
        held="max(version)",
    )
    # Reversals are pre-aggregated by day and channel group, so even a hot deal's window is small.
    entries = derive(
        union_by_name(new_entries, reversals),
        version="max(offered) OVER (PARTITION BY opportunity_id)",
        newest_held="max(held) OVER (PARTITION BY opportunity_id)",
    )
    unapplied = entries.filter("newest_held IS NULL OR version > newest_held")
    corrections = unapplied.filter("offered IS NOT NULL OR opp_created <> 0")
    return corrections.selectExpr(*key_columns, *FUNNEL_STEPS, "version")


def sum_funnel_parts(*parts: DataFrame) -> DataFrame:
    """Sum funnels and ledger entries into one daily funnel, dropping groups with no deals left."""
    combined = union_by_name(
        *(part.selectExpr("dt", "channel_group", *FUNNEL_STEPS) for part in parts)
    )
    return summarize(combined, "dt", "channel_group", **STEP_SUM_MEASURES).filter(
        "opp_created > 0"
    )
