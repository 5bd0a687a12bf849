"""The five reporting views, for SQL and dashboard users.

The views are not materialized. The four period views read their date range from two session
variables at query time, so users can change it without rebuilding or republishing anything:

    SET VAR report_start = DATE '2023-07-01', report_end = DATE '2023-12-31';
    SELECT * FROM period_funnel;
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.sqltext import identifier, literal
from funnelworks.operators import funnels, periods
from funnelworks.operators.frames import (
    create_literal_df,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.operators.periods import PeriodReport
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.plans.parallel import run_concurrently
from funnelworks.settings import PREVIOUS_PERIOD, REPORTING_PERIOD, Period
from funnelworks.sources.store import Store

START_VARIABLE = "session.report_start"
END_VARIABLE = "session.report_end"

PERIOD_REPORTS: dict[str, Callable[[Model], PeriodReport]] = {
    "period_funnel": lambda m: periods.period_funnel(
        m["fact_opportunity"], m["fact_lead"]
    ),
    "period_wins_by_source": lambda m: periods.period_wins_by_source(m.opportunities()),
    "period_loss_reasons": lambda m: periods.period_loss_reasons(
        m["fact_opportunity"], m["dim_reason"]
    ),
    "period_spend_cac": lambda m: periods.period_spend_cac(
        m["fact_spend"], m["fact_opportunity"]
    ),
}
VIEWS = ("funnel_monthly", *PERIOD_REPORTS)

# The primary metric column of each view.
HEADLINE_METRICS = {
    "funnel_monthly": "closed_won",
    "period_funnel": "closed_won",
    "period_wins_by_source": "wins",
    "period_loss_reasons": "closed_lost",
    "period_spend_cac": "wins",
}

_VIEW_INPUTS = ("fact_lead", "fact_opportunity", "dim_reason", "fact_spend")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a temporary view, which is recomputed on every query."""
    df.createOrReplaceTempView(identifier(name))
    return df


def set_report_window(spark: SparkSession, period: Period) -> None:
    """Set the reporting window used by the period views in this session."""
    for variable, boundary_date in (
        (START_VARIABLE, period.start),
        (END_VARIABLE, period.end),
    ):
        spark.sql(
            f"DECLARE OR REPLACE VARIABLE {variable} DATE DEFAULT {literal(boundary_date)}"
        )


def publish_views(model: Model, period: Period = REPORTING_PERIOD) -> None:
    """Publish all five views over the model's tables, with `period` as the initial window."""
    set_report_window(model.spark, period)
    funnel_monthly(model.spark, model)
    for name in PERIOD_REPORTS:
        _publish_period_view(model, name)


def publish_report_views(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    windows: Sequence[Period] = (REPORTING_PERIOD, PREVIOUS_PERIOD),
) -> DataFrame:
    """Write the underlying tables, publish the views, and query each view for each window.

    Returns the row count and headline metric total per view and window, as a SQL user would
    see them. The first window remains active afterwards.
    """
    model = open_model(spark, source)
    store = Store(spark, target)
    fact_model = model.for_facts()
    input_dfs = {table: fact_model[table] for table in _VIEW_INPUTS}
    stored_dfs = run_concurrently(
        spark, lambda table: store.replace(table, input_dfs[table]), input_dfs
    )
    publish_views(model.using(**stored_dfs), windows[0])

    expected_keys = [(view, window.start) for window in windows for view in VIEWS]
    metric_dfs = [
        create_literal_df(spark, expected_keys, view_name="STRING", window_start="DATE")
    ]
    for window in reversed(windows):
        set_report_window(spark, window)
        metric_dfs += [
            project(
                spark.table(view),
                view_name=literal(view),
                window_start=literal(window.start),
                row_count="1",
                total=metric_column,
            )
            for view, metric_column in HEADLINE_METRICS.items()
        ]
    return summarize(
        union_by_name(*metric_dfs),
        "view_name",
        "window_start",
        **build_sum_measures("row_count", "total"),
    )


def funnel_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Publish and return the conversion funnel by channel group and opportunity start month."""
    funnel_df = funnels.funnel_monthly(open_model(spark, source).opportunities())
    return publish_view(funnels.sort_by_period(funnel_df, "month"), "funnel_monthly")


def period_funnel(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Summarize a period's funnel in one row, from leads to the win rate."""
    return _publish_and_query(open_model(spark, source), "period_funnel", period)


def period_wins_by_source(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Rank source values by the number of opportunities won in a period."""
    return _publish_and_query(
        open_model(spark, source), "period_wins_by_source", period
    )


def period_loss_reasons(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Rank reason groups by losses in a period; a loss counts once per reason text in its group."""
    return _publish_and_query(open_model(spark, source), "period_loss_reasons", period)


def period_spend_cac(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return one row with a period's spend, wins and company-wide customer acquisition cost."""
    return _publish_and_query(open_model(spark, source), "period_spend_cac", period)


def _publish_and_query(model: Model, name: str, period: Period) -> DataFrame:
    """Publish a period view and return its rows for `period`, ignoring later window changes."""
    set_report_window(model.spark, period)
    return _publish_period_view(model, name).over(period)


def _publish_period_view(model: Model, name: str) -> PeriodReport:
    # SQL-defined views resolve variables on every query; DataFrame-backed views bind them once.
    report = PERIOD_REPORTS[name](model)
    publish_view(report.rows, f"{name}_rows")
    query = report.as_sql(f"{name}_rows", START_VARIABLE, END_VARIABLE)
    model.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return report
