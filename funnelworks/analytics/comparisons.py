"""Period-over-period comparisons: win decomposition and lead feature drift."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.parsing import label
from funnelworks.operators.frames import derive, project, summarize, with_grand_totals
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import PREVIOUS_PERIOD, REPORTING_PERIOD, Period
from funnelworks.sources.schemas import LIST_COLUMNS

_LOG2_BIN = "if({0} < 1, -1, floor(log2({0})))"

_SCALAR_FEATURES = {
    "status": label("status"),
    "connected_with_decision_maker": "connected_with_decision_maker",
    "predicted_sales": _LOG2_BIN.format("predicted_sales"),
    "location_count": _LOG2_BIN.format("location_count"),
    **{
        f"{column}_length": _LOG2_BIN.format(f"size({column})")
        for column in LIST_COLUMNS
    },
}

# Staged lead features monitored for drift, each expressed as an array of the lead's values.
_LEAD_FEATURES = {
    **{name: f"array(string({expr}))" for name, expr in _SCALAR_FEATURES.items()},
    **{
        c: f"array_distinct(transform({c}, item -> {label('item')}))"
        for c in LIST_COLUMNS
    },
}

# Conventional population stability index (PSI) thresholds.
_MODERATE_SHIFT, _MAJOR_SHIFT = 0.1, 0.25


def decompose_win_change(
    funnel_daily: DataFrame, period: Period, baseline: Period
) -> DataFrame:
    """Decompose each channel group's change in wins, by start date, into volume, mix and rate.

    The volume effect applies the overall change in deal count at the baseline mix and win rates.
    The mix effect comes from the change in the group's share of deals, and the rate effect is the
    residual. The three sum exactly to the change. New groups use the overall baseline win rate.
    """

    def sum_in_period(step: str, window: Period) -> str:
        return f"sum(if({window.covers('dt')}, {step}, 0))"

    group_totals = summarize(
        funnel_daily,
        "channel_group",
        opps_before=sum_in_period("opp_created", baseline),
        opps=sum_in_period("opp_created", period),
        wins_before=sum_in_period("closed_won", baseline),
        wins=sum_in_period("closed_won", period),
    )
    with_overall_rates = with_grand_totals(
        group_totals.filter("opps_before + opps > 0"),
        growth="coalesce(try_divide(sum(opps), sum(opps_before)), 0)",
        overall_rate="coalesce(try_divide(sum(wins_before), sum(opps_before)), 0)",
    )
    wins_at_baseline_rate = (
        "opps * coalesce(try_divide(wins_before, opps_before), overall_rate)"
    )
    return project(
        with_overall_rates,
        *group_totals.columns,
        volume_effect="wins_before * (growth - 1)",
        mix_effect=f"{wins_at_baseline_rate} - wins_before * growth",
        rate_effect=f"wins - {wins_at_baseline_rate}",
    )


def compute_feature_drift(
    staged_leads: DataFrame, period: Period, baseline: Period
) -> DataFrame:
    """Compute each feature's population stability index between two form submission periods.

    Numeric values and list lengths use log2 bins. A lead's weight is split evenly across a list's
    distinct items, and nulls and empty lists form their own bin. Every count is smoothed by adding
    0.5, so a value missing from one period does not make the index infinite.
    """
    in_baseline, in_period = (
        p.covers("form_submission_date") for p in (baseline, period)
    )
    features = project(
        staged_leads.filter(f"{in_baseline} OR {in_period}"),
        before=in_baseline,
        now=in_period,
        **_LEAD_FEATURES,
    )
    weighted_values = derive(
        features.unpivot(["before", "now"], None, "trait", "items"),
        weight="1 / greatest(size(items), 1)",
    ).selectExpr("before", "now", "trait", "weight", "explode_outer(items) AS value")
    bins = summarize(
        weighted_values,
        "trait",
        "value",
        old="sum(if(before, weight, 0)) + 0.5D",
        new="sum(if(now, weight, 0)) + 0.5D",
    )
    # Sum of (p - q) * ln(p / q) over the bins, rearranged to avoid precomputing the totals.
    psi_expr = (
        "sum(new * ln(new / old)) / sum(new) - sum(old * ln(new / old)) / sum(old)"
    )
    feature_psi = summarize(
        bins,
        "trait",
        leads_before="bigint(round(sum(old - 0.5D)))",
        leads="bigint(round(sum(new - 0.5D)))",
        stability_index=psi_expr,
    )
    shift_expr = f"""CASE
        WHEN stability_index >= {_MAJOR_SHIFT} THEN 'major'
        WHEN stability_index >= {_MODERATE_SHIFT} THEN 'moderate'
        ELSE 'none'
    END"""
    return derive(feature_psi, shift=shift_expr)


def period_wins_bridge(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_PERIOD,
    baseline: Period = PREVIOUS_PERIOD,
) -> DataFrame:
    """Explain the change in wins between two periods by deal volume, channel mix and win rate."""
    return decompose_win_change(
        open_model(spark, source)["funnel_daily"], period, baseline
    )


def lead_mix_drift(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_PERIOD,
    baseline: Period = PREVIOUS_PERIOD,
) -> DataFrame:
    """Detect distribution drift in incoming leads, for example after a change to the export."""
    return compute_feature_drift(
        open_model(spark, source)["stg_leads"], period, baseline
    )
