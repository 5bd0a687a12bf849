"""Opportunity stage history and transitions, derived from the CRM change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from funnelworks.functions.lifecycle import CLOSED, WON_STAGE
from funnelworks.functions.parsing import label
from funnelworks.functions.sqltext import literal
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    summarize_by_id,
)
from funnelworks.operators.markov import compute_absorption_probabilities
from funnelworks.operators.sequences import partition_into_slices, with_window_columns
from funnelworks.operators.skew import HotKeys, hot_keys, salted_join
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.settings import EXTRACT_DATE, FEED_END_DATE
from funnelworks.sources.scratch import materialize
from funnelworks.sources.store import Store

_DEAL_KEY = "opportunity_id"
_ORDER_COLUMNS = ("changed_at", "change_id")
_SECONDS_PER_DAY = 86_400

# Sentinel: the extract has no stage entry time, which is only known to precede every change.
_UNKNOWN_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def build_stage_intervals(
    changes: DataFrame, hot_deals: HotKeys | None = None
) -> DataFrame:
    """Collapse a deal's consecutive changes with the same stage into one row per interval.

    An interval ends at the next stage change or deletion, and is current if there is none.
    `next_stage` holds the new stage when a stage change ended the interval.
    """
    stage = f"if(is_deleted, NULL, {label('stage_name')})"
    states = project(
        changes,
        _DEAL_KEY,
        *_ORDER_COLUMNS,
        state=f"struct(is_deleted, {stage} AS stage)",
    )
    skewed_keys = hot_keys(changes, _DEAL_KEY) if hot_deals is None else hot_deals
    sliced = partition_into_slices(
        states.distinct(), _DEAL_KEY, _ORDER_COLUMNS, skewed_keys
    )
    windowed = with_window_columns(sliced, _DEAL_KEY, _ORDER_COLUMNS, value="state")
    # Keep only the first change of each interval; the row offset to the next is its change count.
    starts = derive(
        windowed.filter("NOT state <=> previous"), step="running", past_last="total + 1"
    )
    intervals = with_window_columns(
        starts,
        _DEAL_KEY,
        _ORDER_COLUMNS,
        value="struct(changed_at, step, state)",
        weight="int(NOT state.is_deleted)",
    )
    return project(
        intervals.filter("NOT state.is_deleted"),
        _DEAL_KEY,
        spell_no="int(running)",
        stage_name="state.stage",
        valid_from="changed_at",
        valid_to="following.changed_at",
        saves="coalesce(following.step, past_last) - step",
        ended_by="""CASE following.state.is_deleted
            WHEN true THEN 'deletion' WHEN false THEN 'stage_change' END""",
        next_stage="following.state.stage",
    )


def summarize_stage_transitions(intervals: DataFrame) -> DataFrame:
    """Compute the transition count and average days to transition for each pair of stages."""
    transitions = summarize(
        intervals.filter("ended_by = 'stage_change'"),
        "stage_name AS from_stage",
        "next_stage AS to_stage",
        moves="count(*)",
        opportunities=f"count(DISTINCT {_DEAL_KEY})",
        seconds="sum(CAST(valid_to - valid_from AS DECIMAL(20, 6)))",
    )
    return project(
        transitions,
        "from_stage",
        "to_stage",
        "moves",
        "opportunities",
        share="moves / sum(moves) OVER (PARTITION BY from_stage)",
        avg_days=f"double(seconds) / moves / {_SECONDS_PER_DAY}",
    )


def compute_win_probabilities(intervals: DataFrame) -> DataFrame:
    """Compute each open stage's win probability, assuming historical transition rates hold."""
    outcome_counts = materialize(
        summarize(
            intervals.filter(f"NOT {CLOSED}"),
            "stage_name",
            "ended_by",
            "next_stage",
            times="count(*)",
        )
    )
    stage_changes = outcome_counts.filter("ended_by = 'stage_change'")
    transitions = project(
        stage_changes, "times", origin="stage_name", destination="next_stage"
    )
    stages = summarize(
        outcome_counts, "stage_name", waiting="sum(if(ended_by IS NULL, times, 0))"
    )
    return project(
        stages.join(
            compute_absorption_probabilities(transitions, WON_STAGE),
            expr("stage_name <=> state"),
            "left",
        ),
        "stage_name",
        win_probability="coalesce(chance, 0)",
        open_opportunities="waiting",
        expected_wins="waiting * coalesce(chance, 0)",
    )


def build_initial_changes(extract: DataFrame) -> DataFrame:
    """Build a change record with a sentinel timestamp for each open deal in a raw extract.

    Among duplicate rows, a closed one is treated as the latest; otherwise the max stage is used.
    """
    staged = project(
        extract.filter(f"{_DEAL_KEY} IS NOT NULL"),
        _DEAL_KEY,
        stage_name=label("stage_name"),
    )
    deals = summarize_by_id(
        staged, _DEAL_KEY, closed=f"bool_or({CLOSED})", stage_name="max(stage_name)"
    )
    defaults = {"changed_at": _UNKNOWN_START, "change_id": "0L", "is_deleted": "false"}
    return project(deals.filter("NOT closed"), _DEAL_KEY, "stage_name", **defaults)


def find_overdue_intervals(
    intervals: DataFrame, extracted: date, as_of: date, quantile: float
) -> DataFrame:
    """Return intervals open at `as_of` that exceed their stage's `quantile` of completed durations.

    An interval that predates the feed is measured from the `extracted` date. Its duration is a
    lower bound, so it is flagged `at_least` and excluded from the threshold calculation.
    """
    cutoff = literal(as_of)
    with_start = derive(
        intervals.filter(f"NOT {CLOSED} AND stage_name IS NOT NULL"),
        since=f"if(valid_from = {_UNKNOWN_START}, {literal(extracted)}, valid_from)",
    )
    durations = materialize(
        project(
            with_start.filter(f"date(since) <= {cutoff}"),
            "stage_name",
            _DEAL_KEY,
            "since",
            days_in_stage=f"datediff(least(date(valid_to), {cutoff}), date(since))",
            at_least=f"valid_from = {_UNKNOWN_START}",
            ended_by=f"if(date(valid_to) <= {cutoff}, ended_by, NULL)",
        )
    )
    thresholds = summarize(
        durations.filter("ended_by = 'stage_change' AND NOT at_least"),
        "stage_name",
        usual_limit_days=f"percentile(days_in_stage, {literal(quantile)})",
    )
    open_intervals = durations.filter("ended_by IS NULL").drop("ended_by")
    with_thresholds = salted_join(open_intervals, thresholds, ["stage_name"], "inner")
    return with_thresholds.filter("days_in_stage > usual_limit_days")


def opportunity_stage_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store each opportunity's stage history as validity intervals."""
    history = _load_stage_intervals(open_model(spark, source)).drop("next_stage")
    return Store(spark, target).replace("opportunity_stage_history", history)


def stage_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often and how fast opportunities move between each pair of stages."""
    return summarize_stage_transitions(_load_stage_intervals(open_model(spark, source)))


def stage_win_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Report each open stage's win probability and the expected wins from its current deals."""
    return compute_win_probabilities(_load_stage_intervals(open_model(spark, source)))


def stalled_opportunities(
    spark: SparkSession,
    source: Source,
    as_of: date = FEED_END_DATE,
    quantile: float = 0.9,
    extracted: date = EXTRACT_DATE,
) -> DataFrame:
    """List open deals whose time in stage exceeds that stage's `quantile` of completed durations.

    Includes deals that have not been updated since the extract.
    """
    model = open_model(spark, source)
    changes = union_by_name(
        build_initial_changes(model.raw("opportunities")),
        model.raw("opportunity_changes"),
    )
    intervals = build_stage_intervals(
        changes, model.hot("opportunity_changes", _DEAL_KEY)
    )
    return find_overdue_intervals(intervals, extracted, as_of, quantile)


def _load_stage_intervals(model: Model) -> DataFrame:
    return build_stage_intervals(
        model.raw("opportunity_changes"), model.hot("opportunity_changes", _DEAL_KEY)
    )
