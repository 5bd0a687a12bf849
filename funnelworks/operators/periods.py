"""Reports aggregated over a date range.

Each report is defined by dated input rows and aggregate expressions. The same definition produces
results for a single period, for a table of periods, or as a SQL view with a parameterized date
range. Inputs from different fact tables are unioned, so every report is a single aggregation.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from funnelworks.functions.lifecycle import LOST, WON
from funnelworks.operators.frames import (
    derive,
    alias_expressions,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.operators.funnels import FUNNEL_STEPS, with_funnel_steps
from funnelworks.operators.rules import in_period
from funnelworks.settings import REPORTING_PERIOD, Period


@dataclass(frozen=True)
class PeriodReport:
    """Input rows (date `dt`, grouping `keys`, amounts) and `measures` built from summed amounts."""

    rows: DataFrame
    measures: Mapping[str, str]
    keys: tuple[str, ...] = ()
    ranked_by: str | None = None

    def over(self, period: Period = REPORTING_PERIOD) -> DataFrame:
        """Aggregate one period. Without keys, return one row even if the period is empty."""
        report_df = summarize(
            in_period(self.rows, "dt", period), *self.keys, **self.measures
        )
        return (
            report_df.orderBy(desc(self.ranked_by), *self.keys)
            if self.ranked_by
            else report_df
        )

    def over_each(self, periods_df: DataFrame) -> DataFrame:
        """The report for each row of `periods` (period_name, start_date, end_date).

        The rows are first added up per day, and a period meets only the days of the years that
        it touches. A period with a missing or reversed bound holds no day.
        """
        amount_columns = [
            name for name in self.rows.columns if name not in ("dt", *self.keys)
        ]
        daily_df = summarize(
            self.rows,
            "dt",
            *self.keys,
            **{name: f"sum({name})" for name in amount_columns},
        )
        years_expr = "if(start_date <= end_date, sequence(year(start_date), year(end_date)), NULL)"
        joined_df = derive(periods_df, period_year=f"explode_outer({years_expr})").join(
            daily_df,
            expr("period_year = year(dt) AND dt BETWEEN start_date AND end_date"),
            "left",
        )
        return summarize(joined_df, "period_name", *self.keys, **self.measures)

    def as_sql(self, rows_view: str, start: str, end: str) -> str:
        """Build the report query over a view of `rows`, bounded by two SQL date expressions."""
        keys_sql = ", ".join(self.keys)
        clauses = [
            f"SELECT {', '.join([*self.keys, *alias_expressions(self.measures)])}",
            f"FROM {rows_view} WHERE dt BETWEEN {start} AND {end}",
        ]
        if self.keys:
            clauses.append(f"GROUP BY {keys_sql}")
        if self.ranked_by:
            clauses.append(f"ORDER BY {self.ranked_by} DESC, {keys_sql}")
        return " ".join(clauses)


def period_funnel(opportunities_df: DataFrame, leads_df: DataFrame) -> PeriodReport:
    """Report leads by form date, funnel steps by opportunity start date, and wins per demo held.

    The win rate can exceed 1 because a win does not require a demo. If no opportunity started in
    the period, the steps after `opps` are null.
    """
    submissions_df = project(leads_df, dt="form_submission_date", leads="1")
    steps_df = project(
        with_funnel_steps(opportunities_df), *FUNNEL_STEPS, dt="opp_start_date"
    )
    measures = {
        **build_sum_measures("leads"),
        "opps": "coalesce(sum(opp_created), 0)",
        **{step: f"sum({step})" for step in FUNNEL_STEPS[1:]},
        "win_rate_from_demo": "try_divide(sum(closed_won), sum(demos_held))",
    }
    return PeriodReport(union_by_name(submissions_df, steps_df), measures)


def period_wins_by_source(opportunities_df: DataFrame) -> PeriodReport:
    """Report wins per source by close date, highest first. Requires a `channel_group` column."""
    keys = ("channel_group", "source_channel")
    wins_df = project(opportunities_df.filter(WON), *keys, dt="close_date", wins="1")
    return PeriodReport(wins_df, build_sum_measures("wins"), keys, ranked_by="wins")


def period_loss_reasons(
    opportunities_df: DataFrame, dim_reason_df: DataFrame, count_once: bool = False
) -> PeriodReport:
    """Report losses per reason group by close date, highest first.

    To match the historically published report, each loss is counted once per reason dimension row
    in its group; set `count_once` for the true counts. A group missing from the dimension has a
    null `reason_group`, and its losses are counted once.
    """
    keys = ("reason_group", "loss_reason_group")
    # Safe to broadcast: one row per keyword rule group, regardless of the dimension's size.
    group_sizes_df = broadcast(
        summarize(dim_reason_df, "reason_group", texts="count(*)")
    )
    joined_df = opportunities_df.filter(LOST).join(
        group_sizes_df, expr("loss_reason_group = reason_group"), "left"
    )
    weight = "1" if count_once else "coalesce(texts, 1)"
    losses_df = project(joined_df, *keys, dt="close_date", closed_lost=weight)
    return PeriodReport(
        losses_df, build_sum_measures("closed_lost"), keys, ranked_by="closed_lost"
    )


def period_spend_cac(spend_df: DataFrame, opportunities_df: DataFrame) -> PeriodReport:
    """Report spend (for months starting in the period), wins by close date, and spend per win."""
    return build_spend_per_win_report(
        spend_df, project(opportunities_df.filter(WON), dt="close_date", wins="1")
    )


def build_spend_per_win_report(
    spend_df: DataFrame, wins_df: DataFrame, **extra_measures: str
) -> PeriodReport:
    """Build the `period_spend_cac` report from wins given as `dt`, `wins` and any extra amounts."""
    measures = {
        "total_spend": "CAST(sum(total_spend) AS DECIMAL(24, 2))",
        **build_sum_measures("wins"),
        "naive_cac": "try_divide(double(sum(total_spend)), sum(wins))",
        **extra_measures,
    }
    return PeriodReport(
        union_by_name(project(spend_df, "total_spend", dt="month_date"), wins_df),
        measures,
    )
