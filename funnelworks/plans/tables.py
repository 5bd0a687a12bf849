"""Jobs that rebuild individual warehouse tables.

Each job overwrites its table in `target` and returns the stored rows. With `strict`, an unparseable
date fails the job and leaves the existing table in place; otherwise that date becomes null.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators import star
from funnelworks.operators.funnels import sort_by_period
from funnelworks.plans.model import Source, open_model
from funnelworks.sources.store import Store


def stg_leads(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage leads: parse the form date, numbers and lists, then drop duplicate rows."""
    return _rebuild_table(spark, source, target, "stg_leads", strict)


def stg_opportunities(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage opportunities: correct the century in two date columns, then drop duplicate rows."""
    return _rebuild_table(spark, source, target, "stg_opportunities", strict)


def stg_advertising(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage the advertising sheet: parse its months and amounts."""
    return _rebuild_table(spark, source, target, "stg_advertising", strict)


def stg_compensation(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage the sales compensation sheet: parse its months and both teams' amounts."""
    return _rebuild_table(spark, source, target, "stg_compensation", strict)


def typed_leads(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse timestamps, normalize labels and fill defaults in the staged leads."""
    return _rebuild_table(spark, source, target, "typed_leads", strict)


def typed_opportunities(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse timestamps and normalize the stage, reason and source in the staged opportunities."""
    return _rebuild_table(spark, source, target, "typed_opportunities", strict)


def monthly_spend(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Combine advertising and sales compensation by month, and also rebuild the spend fact."""
    store = Store(spark, target)
    spend_df = store.replace(
        "monthly_spend", open_model(spark, source).derive("monthly_spend")
    )
    store.replace("fact_spend", star.fact_spend(spend_df))
    return spend_df


def dim_channel(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the channel dimension, mapping each source value to its channel group."""
    return _rebuild_table(spark, source, target, "dim_channel")


def dim_reason(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the reason dimension, mapping each loss reason to its reason group."""
    return _rebuild_table(spark, source, target, "dim_reason")


def fact_lead(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the lead fact, with one row per staged lead row."""
    return _rebuild_table(spark, source, target, "fact_lead")


def fact_opportunity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the opportunity fact, with lifecycle dates and a loss reason group."""
    return _rebuild_table(spark, source, target, "fact_opportunity")


def funnel_daily(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count opportunities, demos, wins and losses by start date and channel group."""
    return sort_by_period(_rebuild_table(spark, source, target, "funnel_daily"), "dt")


def cac_ltv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute wins, mean lifetime value and company spend per win, by month and channel group."""
    return _rebuild_table(spark, source, target, "cac_ltv")


def _rebuild_table(
    spark: SparkSession,
    source: Source,
    target: str | None,
    table: str,
    strict: bool = False,
) -> DataFrame:
    return Store(spark, target).replace(
        table, open_model(spark, source, strict).derive(table)
    )
