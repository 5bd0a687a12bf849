"""Sanity checks on the fact tables and the funnels built from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import (
    CLOSE_BEFORE_START,
    DEMO_HELD,
    LOST,
    NO_SHOW_WITH_DEMO_TIME,
    START_BEFORE_CREATED,
    START_MONTH,
    WON,
)
from funnelworks.functions.sqltext import literal
from funnelworks.operators import funnels
from funnelworks.operators.frames import (
    create_literal_df,
    derive,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.plans.views import PERIOD_REPORTS, publish_view
from funnelworks.settings import REPORTING_PERIOD, Period

HELD_EXCEEDS_SET = "demos_held > demos_set"

# Match the reason text directly so that changes to the keyword rules don't affect this check.
_NO_SHOW_REASON_WITH_DEMO_TIME = (
    "demo_held_ts IS NOT NULL AND contains(lost_reason, 'NO DEMO HELD')"
)

# Row-level fact checks: name -> (failure condition, discrepancy in days).
_ROW_CHECKS = {
    "rows_time_but_no_demo": (NO_SHOW_WITH_DEMO_TIME, "int(NULL)"),
    "opp_start_lt_created": (
        START_BEFORE_CREATED,
        "datediff(created_date, opp_start_date)",
    ),
    "close_lt_start": (CLOSE_BEFORE_START, "datediff(opp_start_date, close_date)"),
}


def held_exceeds_set(funnel_df: DataFrame) -> DataFrame:
    """Return the funnel rows with more demos held than set. A valid funnel has none."""
    return funnel_df.filter(HELD_EXCEEDS_SET)


def count_no_shows_with_demo_time(typed_df: DataFrame) -> DataFrame:
    """Return a single-row count of typed opportunities with a demo time but no demo held."""
    return summarize(
        typed_df.filter(_NO_SHOW_REASON_WITH_DEMO_TIME),
        rows_time_but_no_demo="count(*)",
    )


def count_starts_before_created(fact_df: DataFrame) -> DataFrame:
    """Return a single-row count of opportunities that start before their creation date."""
    return summarize(
        fact_df.filter(START_BEFORE_CREATED), opp_start_lt_created="count(*)"
    )


def count_violations(
    funnel_df: DataFrame, typed_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return `check_name` and `offending_rows` for each of the three standard checks."""
    count_dfs = (
        summarize(held_exceeds_set(funnel_df), held_exceeds_set="count(*)"),
        count_no_shows_with_demo_time(typed_df),
        count_starts_before_created(fact_df),
    )
    return union_by_name(
        *(df.unpivot([], None, "check_name", "offending_rows") for df in count_dfs)
    )


def standard_offences(model: Model) -> DataFrame:
    """Run `count_violations` on the monthly funnel, typed opportunities and opportunity fact."""
    return count_violations(
        _build_monthly_funnel(model),
        model["typed_opportunities"],
        model["fact_opportunity"],
    )


def check_funnel_grains(funnel_by_grain: Mapping[str, DataFrame]) -> DataFrame:
    """Return each grain's row count, held-exceeds-set violations and total demos set and held."""
    return union_by_name(
        *(
            summarize(
                funnel_df,
                grain=literal(grain),
                rows_checked="count(*)",
                violations=f"count_if({HELD_EXCEEDS_SET})",
                **build_sum_measures("demos_set", "demos_held"),
            )
            for grain, funnel_df in funnel_by_grain.items()
        )
    )


def qa_held_exceeds_set(spark: SparkSession, source: Source) -> DataFrame:
    """List the rows of the monthly funnel with more demos held than set."""
    return held_exceeds_set(_build_monthly_funnel(open_model(spark, source)))


def qa_no_show_with_demo_time(spark: SparkSession, source: Source) -> DataFrame:
    """Count the no-shows that the demo time alone would misclassify as held demos."""
    return count_no_shows_with_demo_time(
        open_model(spark, source)["typed_opportunities"]
    )


def qa_start_before_created(spark: SparkSession, source: Source) -> DataFrame:
    """Count the opportunities whose demo was booked before their record was created."""
    return count_starts_before_created(open_model(spark, source)["fact_opportunity"])


def qa_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run the three standard checks and return the violation count for each.

    Funnel rows that fail the first check are published as the view `qa_held_exceeds_set`.
    """
    model = open_model(spark, source).sharing("typed_opportunities")
    publish_view(held_exceeds_set(_build_monthly_funnel(model)), "qa_held_exceeds_set")
    return standard_offences(model)


def qa_held_all_grains(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Check that demos held never exceed demos set at the daily, monthly and period grains."""
    model = open_model(spark, source).sharing("fact_opportunity")
    # The period's lead count is not checked, so avoid reading the leads.
    empty_leads_df = create_literal_df(spark, [], form_submission_date="DATE")
    return check_funnel_grains(
        {
            "daily": model["funnel_daily"],
            "monthly": _build_monthly_funnel(model),
            "period": PERIOD_REPORTS["period_funnel"](
                model.using(fact_lead=empty_leads_df)
            ).over(period),
        }
    )


def qa_offending_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per opportunity row and failed lifecycle check, for correction in the CRM."""
    check_structs = ", ".join(
        f"named_struct('check_name', '{name}', 'failed', {condition}, 'days_early', {days_expr})"
        for name, (condition, days_expr) in _ROW_CHECKS.items()
    )
    id_columns = ("opportunity_id", "account_id", "stage_name")
    fact_df = open_model(spark, source)["fact_opportunity"]
    results_df = fact_df.selectExpr(*id_columns, f"inline(array({check_structs}))")
    return results_df.filter("failed").selectExpr(
        "check_name", *id_columns, "days_early"
    )


def demo_guard_rail_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the monthly demo counts with counts based on the raw fields alone.

    `flag_conflicts` counts rows whose manually set flag disagrees with the demo-held rule.
    """
    comparison_df = funnels.aggregate_funnel(
        open_model(spark, source).opportunity_details(),
        f"{START_MONTH} AS month",
        "channel_group",
        unguarded_set="count(demo_set_date)",
        unguarded_held="count(demo_held_date)",
        unguarded_violation="count(demo_held_date) > count(demo_set_date)",
        flag_conflicts=f"count_if(demo_held <> {DEMO_HELD})",
    )
    return comparison_df.drop("opp_created", "closed_won", "closed_lost")


def mart_reconciliation(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Reconcile each mart's headline total against a count of the underlying fact rows.

    Three differ by design: `cac_ltv` and `period_loss_reasons` count some opportunities more than
    once, and `period_funnel` attributes wins to their start date. Any other difference is a defect.
    """
    model = (
        open_model(spark, source).sharing("typed_opportunities").sharing("fact_lead")
    )
    marts = {
        "funnel_daily": model["funnel_daily"],
        "funnel_monthly": _build_monthly_funnel(model),
        "cac_ltv": model["cac_ltv"],
        **{
            name: build_report(model).over(period)
            for name, build_report in PERIOD_REPORTS.items()
        },
    }
    won_in_period = f"{WON} AND {period.covers('close_date')}"
    comparisons = {
        "funnel_daily": ("opp_created", "true"),
        "funnel_monthly": ("closed_won", WON),
        "cac_ltv": ("wins", WON),
        "period_funnel": ("closed_won", won_in_period),
        "period_wins_by_source": ("wins", won_in_period),
        "period_spend_cac": ("wins", won_in_period),
        "period_loss_reasons": (
            "closed_lost",
            f"{LOST} AND {period.covers('close_date')}",
        ),
    }
    mart_metric_dfs = [
        project(marts[name], mart=literal(name), mart_total=column)
        for name, (column, _) in comparisons.items()
    ]
    count_exprs = {
        name: f"count_if({condition})" for name, (_, condition) in comparisons.items()
    }
    fact_counts_df = summarize(model["fact_opportunity"], **count_exprs)
    combined_df = union_by_name(
        *mart_metric_dfs, fact_counts_df.unpivot([], None, "mart", "fact_total")
    )
    totals_df = summarize(
        combined_df, "mart", **build_sum_measures("mart_total", "fact_total")
    )
    return derive(totals_df, difference="mart_total - fact_total")


def _build_monthly_funnel(model: Model) -> DataFrame:
    return funnels.funnel_monthly(model.opportunities())
