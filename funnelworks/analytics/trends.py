"""Funnel trends over time.

Rows are pre-aggregated by day or month, so window partition sizes depend on the date range
rather than the number of deals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import (
    CLOSE_MONTH,
    CLOSED,
    CYCLE_DAYS,
    OUTCOME,
    START_MONTH,
)
from funnelworks.functions.sqltext import literal, literals
from funnelworks.operators.frames import derive, project, summarize, build_sum_measures
from funnelworks.operators.funnels import STEP_SUM_MEASURES, aggregate_funnel
from funnelworks.plans.model import Source, open_model
from funnelworks.plans.views import PERIOD_REPORTS
from funnelworks.settings import EXTRACT_DATE, REPORTING_PERIOD, Period

GRAINS = ("week", "month", "quarter", "year", "all")
ROLLING_DAYS = 28
MATURITY_MONTHS = 12
STALLED_AFTER_DAYS = 90


def build_funnel_rollup(opportunities: DataFrame) -> DataFrame:
    """Aggregate funnel counts and distinct accounts at every grain, by channel group and overall.

    Each row belongs to ten groups. Rows are repartitioned by account before being exploded, so
    the distinct account count does not shuffle ten copies of the fact table.
    """
    daily = aggregate_funnel(
        opportunities, "account_id", "opp_start_date", "channel_group"
    )
    by_grain = derive(
        daily.repartition("account_id"), grain=f"explode(array({literals(GRAINS)}))"
    )
    exploded = derive(
        derive(by_grain, all_channels="explode(array(false, true))"),
        period_start="if(grain = 'all', NULL, trunc(opp_start_date, grain))",
        channel_group="if(all_channels, NULL, channel_group)",
    )
    keys = ("grain", "period_start", "all_channels", "channel_group")
    return summarize(
        summarize(exploded, *keys, "account_id", **STEP_SUM_MEASURES),
        *keys,
        **STEP_SUM_MEASURES,
        accounts="count(account_id)",
        win_rate_from_demo="try_divide(sum(closed_won), sum(demos_held))",
    )


def compute_rolling_rates(funnel_daily: DataFrame) -> DataFrame:
    """Compute rolling 28-day totals, win rate and prior-window win rate for each dated row."""

    def rolling_sum(step: str, lag_days: int = 0) -> str:
        return f"""sum({step}) OVER (PARTITION BY channel_group ORDER BY dt
            RANGE BETWEEN {lag_days + ROLLING_DAYS - 1} PRECEDING AND {lag_days} PRECEDING)"""

    def win_rate(lag_days: int) -> str:
        won = rolling_sum("closed_won", lag_days)
        held = rolling_sum("demos_held", lag_days)
        return f"try_divide({won}, {held})"

    return project(
        funnel_daily.filter("dt IS NOT NULL"),
        "dt",
        "channel_group",
        opp_created_28d=rolling_sum("opp_created"),
        demos_held_28d=rolling_sum("demos_held"),
        closed_won_28d=rolling_sum("closed_won"),
        win_rate_28d=win_rate(0),
        prior_win_rate_28d=win_rate(ROLLING_DAYS),
    )


def compute_cohort_maturity(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute cumulative wins and losses per start-month cohort at each age reached by `as_of`."""
    closings = aggregate_funnel(
        fact, f"{START_MONTH} AS cohort_month", f"{CLOSE_MONTH} AS close_month"
    )
    by_age = derive(closings, age_months=f"explode(sequence(0, {MATURITY_MONTHS}))")
    cutoff_month = "add_months(cohort_month, age_months)"
    cohorts = summarize(
        by_age.filter(f"{cutoff_month} <= {literal(as_of)}"),
        "cohort_month",
        "age_months",
        opportunities="sum(opp_created)",
        won_by_then=f"sum(if(close_month <= {cutoff_month}, closed_won, 0))",
        lost_by_then=f"sum(if(close_month <= {cutoff_month}, closed_lost, 0))",
    )
    return derive(cohorts, win_share="won_by_then / opportunities")


def summarize_open_deals_by_day(opportunities: DataFrame, period: Period) -> DataFrame:
    """Compute the count and age of open deals at the end of each day in `period`.

    To avoid one row per deal per open day, each deal emits three deltas to its group's running
    totals: when it opens, when it becomes stalled and when it closes.
    """
    intervals = project(
        opportunities,
        "channel_group",
        opened="opp_start_date",
        closed=f"if({CLOSED}, close_date, date_add({literal(period.end)}, 1))",
    ).filter("opened < closed")
    stalled_date = f"least(date_add(opened, {STALLED_AFTER_DAYS + 1}), closed)"
    events = intervals.selectExpr(
        "channel_group",
        "opened",
        f"stack(3, opened, 1, 0, {stalled_date}, 0, 1, closed, -1, -1) AS (day, deals, stalled)",
    )
    daily_deltas = summarize(
        derive(events, day=f"greatest(day, {literal(period.start)})").filter(
            period.covers("day")
        ),
        "channel_group",
        "day",
        **build_sum_measures("deals", "stalled"),
        start_days="sum(deals * unix_date(opened))",
    )
    window = "OVER (PARTITION BY channel_group ORDER BY day)"
    balances = project(
        daily_deltas,
        "channel_group",
        "day",
        last_day=f"coalesce(date_sub(lead(day) {window}, 1), {literal(period.end)})",
        **{
            name: f"sum({name}) {window}" for name in ("deals", "stalled", "start_days")
        },
    )
    daily_balances = derive(
        balances.filter("deals > 0"),
        today="explode(sequence(unix_date(day), unix_date(last_day)))",
    )
    return project(
        daily_balances,
        "date_from_unix_date(today) AS dt",
        "channel_group",
        open_opportunities="deals",
        avg_age_days="(today * deals - start_days) / deals",
        older_than_90_days="stalled",
    )


def compute_cycle_percentiles(opportunities: DataFrame) -> DataFrame:
    """Compute exact sales cycle statistics, in days, per channel group and outcome.

    Spark's exact percentile keeps one counter per distinct value, here one per cycle length.
    """
    cycles = project(
        opportunities.filter(CLOSED), "channel_group", outcome=OUTCOME, days=CYCLE_DAYS
    )
    percentiles = "percentile(days, array(0.5D, 0.9D))"
    return summarize(
        cycles.filter("days >= 0"),
        "channel_group",
        "outcome",
        opportunities="count(*)",
        avg_days="avg(days)",
        median_days=f"{percentiles}[0]",
        p90_days=f"{percentiles}[1]",
        max_days="max(days)",
    )


def compute_closing_curves(opportunities: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of each channel group's deals won, lost or open by age in days.

    Averaging only closed deals underestimates cycle length, since slow deals are still open.
    The Aalen-Johansen estimator accounts for this by treating open deals as right-censored.
    Deals with a missing date or a close date before their start date are excluded.
    """
    cutoff = literal(as_of)
    observations = project(
        opportunities.filter(f"NOT {CLOSED} OR close_date IS NOT NULL"),
        "channel_group",
        age_days=f"datediff(if({CLOSED}, least(close_date, {cutoff}), {cutoff}), opp_start_date)",
        outcome=f"if(close_date <= {cutoff}, {OUTCOME}, 'open')",
    )
    counts = summarize(
        observations.filter("age_days >= 0"),
        "channel_group",
        "age_days",
        deals="count(*)",
        won="count_if(outcome = 'won')",
        lost="count_if(outcome = 'lost')",
    )
    by_age = "PARTITION BY channel_group ORDER BY age_days"
    risk_table = derive(counts, at_risk=f"sum(deals) OVER ({by_age} DESC)").filter(
        "won + lost > 0"
    )
    prior_window = f"OVER ({by_age} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_survival = (
        f"exp(coalesce(sum(ln(1 - (won + lost) / at_risk)) {prior_window}, 0))"
    )
    return project(
        derive(risk_table, survived=prior_survival),
        "channel_group",
        "age_days",
        "at_risk",
        "won",
        "lost",
        won_share=f"sum(survived * won / at_risk) OVER ({by_age})",
        lost_share=f"sum(survived * lost / at_risk) OVER ({by_age})",
        open_share="survived * (1 - (won + lost) / at_risk)",
    )


def report_period_funnels(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the funnel for every named reporting period."""
    model = open_model(spark, source)
    return PERIOD_REPORTS["period_funnel"](model).over_each(model.raw("report_periods"))


def funnel_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the funnel by week, month, quarter, year and overall for dashboards."""
    return build_funnel_rollup(open_model(spark, source).opportunities())


def rolling_win_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each channel group's rolling 28-day win rate with the previous 28 days."""
    return compute_rolling_rates(open_model(spark, source)["funnel_daily"])


def win_cohort_maturity(
    spark: SparkSession, source: Source, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report cumulative wins and losses for each start-month cohort over the following year."""
    return compute_cohort_maturity(open_model(spark, source)["fact_opportunity"], as_of)


def open_opportunities_daily(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report the count and age of open deals at the end of each day in a period."""
    return summarize_open_deals_by_day(
        open_model(spark, source).opportunities(), period
    )


def sales_cycle_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Report the mean, median and 90th percentile of days to close."""
    return compute_cycle_percentiles(open_model(spark, source).opportunities())


def time_to_close_curves(
    spark: SparkSession, source: Source, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate cumulative win and loss curves per channel group, accounting for open deals."""
    return compute_closing_curves(open_model(spark, source).opportunities(), as_of)
