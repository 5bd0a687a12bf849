"""Weekly waterfall of open deals, reconciling each stage's opening and closing counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import OUTCOME
from funnelworks.functions.parsing import label
from funnelworks.functions.sqltext import literal
from funnelworks.operators.changes import VERSION_EXPR
from funnelworks.operators.frames import (
    derive,
    union_by_name,
    summarize,
    summarize_by_id,
    build_sum_measures,
)
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import EXTRACT_DATE, FEED_END_DATE, Period

_FEED_PERIOD = Period(EXTRACT_DATE, FEED_END_DATE)

_ENTRIES = ("added", "moved_in")
_EXITS = ("moved_out", "won", "lost", "deleted")


def build_weekly_waterfall(
    extract: DataFrame, changes: DataFrame, period: Period
) -> DataFrame:
    """Compute the opening count, entries, exits and closing count per week and open stage.

    Covers every week that overlaps `period`. Only a deal's start-of-week and end-of-week states
    are compared, and null is treated as a separate stage. Duplicate rows for a deal in the
    extract are resolved by taking the maximum, as in `diff_snapshots`.

    A deal only produces rows for the weeks in which it changed. Counts are running sums of those
    transitions, which avoids materializing a weekly snapshot of all deals.
    """
    first_monday = period.start - timedelta(period.start.weekday())
    last_week = (period.end - first_monday).days // 7
    week_index = (
        f"greatest(0, floor(datediff(changed_at, {literal(first_monday)}) / 7))"
    )
    deals_with_id = extract.filter("opportunity_id IS NOT NULL")
    latest_per_week = union_by_name(
        summarize_by_id(
            deals_with_id,
            "opportunity_id",
            week="-1L",
            gone="false",
            text="max(stage_name)",
        ),
        summarize_by_id(
            changes.filter(f"{week_index} <= {last_week}"),
            "opportunity_id",
            f"{week_index} AS week",
            gone=f"max_by(is_deleted, {VERSION_EXPR})",
            text=f"max_by(stage_name, {VERSION_EXPR})",
        ),
    )
    states = derive(
        derive(latest_per_week, stage_name=label("text")),
        state=f"if(gone, NULL, struct(stage_name, {OUTCOME} AS outcome))",
    )
    lagged = derive(
        states, before="lag(state) OVER (PARTITION BY opportunity_id ORDER BY week)"
    )
    flows = lagged.filter("NOT state <=> before").selectExpr(
        "week",
        """stack(2,
            state, if(before IS NULL, 'added', 'moved_in'),
            before, if(state.outcome = 'open', 'moved_out', coalesce(state.outcome, 'deleted'))
        ) AS (place, flow)""",
    )
    flow_counts = summarize(
        flows.filter("place.outcome = 'open'"),
        "place.stage_name AS stage_name",
        "week AS moved",
        "flow",
        deals="count(*)",
    )
    # Report each transition in its own week and carry it forward into all later balances.
    carried_forward = derive(
        flow_counts.filter(f"{last_week} >= 0"),
        week=f"explode(sequence(greatest(moved, 0), {last_week}))",
        net=f"if(flow IN {_ENTRIES}, deals, -deals)",
    )
    flow_columns = {
        flow: f"if(moved = week AND flow = '{flow}', deals, 0)"
        for flow in (*_ENTRIES, *_EXITS)
    }
    deltas = derive(
        carried_forward,
        opening="if(moved < week, net, 0)",
        **flow_columns,
        closing="net",
    )
    return summarize(
        deltas,
        f"date_add({literal(first_monday)}, int(7 * week)) AS week_start",
        "stage_name",
        **build_sum_measures("opening", *flow_columns, "closing"),
    ).filter("opening + closing > 0")


def open_deal_waterfall(
    spark: SparkSession, source: Source, period: Period = _FEED_PERIOD
) -> DataFrame:
    """Reconcile the weekly opening and closing deal counts for each open stage."""
    model = open_model(spark, source)
    return build_weekly_waterfall(
        model.raw("opportunities"), model.raw("opportunity_changes"), period
    )
