"""Funnel aggregations by start day and start month.

`opportunities` is the opportunity fact with its `channel_group`. A deal's outcome is attributed
to its start period, regardless of when it closed. Counts are of rows rather than distinct ids,
and null keys form their own groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from funnelworks.functions.lifecycle import START_MONTH
from funnelworks.operators.frames import derive, summarize
from funnelworks.operators.rules import with_demo_flags, with_outcome_flags

FUNNEL_STEPS = ("opp_created", "demos_set", "demos_held", "closed_won", "closed_lost")
STEP_SUM_MEASURES = {step: f"sum({step})" for step in FUNNEL_STEPS}


def with_funnel_steps(opportunities: DataFrame) -> DataFrame:
    """Add one column per funnel step: 1 if the row has reached it, else 0."""
    return derive(with_outcome_flags(with_demo_flags(opportunities)), opp_created="1")


def aggregate_funnel(
    opportunities: DataFrame, *keys: str, **extra_measures: str
) -> DataFrame:
    """Count the rows that reached each funnel step, grouped by the `keys` expressions."""
    return summarize(
        with_funnel_steps(opportunities), *keys, **STEP_SUM_MEASURES, **extra_measures
    )


def funnel_daily(opportunities: DataFrame) -> DataFrame:
    """Aggregate the funnel by start day and channel group."""
    return aggregate_funnel(opportunities, "opp_start_date AS dt", "channel_group")


def funnel_monthly(opportunities: DataFrame) -> DataFrame:
    """Aggregate the funnel by start month and channel group."""
    return aggregate_funnel(opportunities, f"{START_MONTH} AS month", "channel_group")


def sort_by_period(funnel: DataFrame, period_column: str) -> DataFrame:
    """Sort a funnel for display by period and channel group, with nulls last."""
    return funnel.orderBy(
        asc_nulls_last(period_column), asc_nulls_last("channel_group")
    )
