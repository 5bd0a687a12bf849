"""Checks for violations of each table's intended grain: one row per id, link or month."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import CLOSE_MONTH, WON
from funnelworks.functions.sqltext import identifier, literal
from funnelworks.operators import staging
from funnelworks.operators.economics import MONEY_TOTAL_TYPE
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    summarize_by_id,
    build_sum_measures,
)
from funnelworks.operators.skew import salted_join
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.sources.schemas import RECORD_ID_COLUMNS

# Ordering columns for selecting a lead's latest version, by priority. Nulls sort lowest.
LEAD_RECENCY_COLUMNS = (
    "last_sales_activity_ts",
    "converted_opportunity_id",
    "status",
    "form_submission_ts",
    "predicted_sales",
    "location_count",
)


def find_conflicting_versions(df: DataFrame, id_column: str) -> DataFrame:
    """Return each duplicate id with the sorted names of the columns that differ across its rows.

    A column differs if its min and max differ or if it mixes null and non-null values. This keeps
    the aggregation state per id constant, regardless of the number of versions.
    """
    diff_exprs = []
    for name in sorted(set(df.columns) - {id_column}):
        column = identifier(name)
        differs = (
            f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        )
        diff_exprs.append(f"if({differs}, {literal(name)}, NULL)")
    versions_df = summarize_by_id(
        df.filter(f"{id_column} IS NOT NULL"),
        id_column,
        versions="count(*)",
        differing_columns=f"concat_ws(',', {', '.join(diff_exprs)})",
    )
    return versions_df.filter("versions > 1").withColumnRenamed(id_column, "record_id")


def get_latest_leads(typed_df: DataFrame) -> DataFrame:
    """Return the latest typed row and the version count for each lead id."""
    latest_df = summarize_by_id(
        typed_df.filter("lead_id IS NOT NULL"),
        "lead_id",
        latest=f"max(struct({', '.join(LEAD_RECENCY_COLUMNS)}))",
        versions="count(*)",
    )
    return latest_df.selectExpr("lead_id", "latest.*", "versions")


def find_link_issues(opportunities_df: DataFrame, leads_df: DataFrame) -> DataFrame:
    """Find opportunity ids that are missing, won without a lead, or shared by several lead rows."""
    links_df = summarize(
        leads_df,
        "converted_opportunity_id AS opportunity_id",
        "lead_id",
        lead_rows="count(*)",
    )
    outcomes_df = project(
        opportunities_df, "opportunity_id", opportunity_rows="1", won_rows=f"int({WON})"
    )
    measures = build_sum_measures("opportunity_rows", "won_rows", "lead_rows")
    counts_df = summarize(
        union_by_name(outcomes_df, links_df).filter("opportunity_id IS NOT NULL"),
        "opportunity_id",
        **measures,
        distinct_leads="count(lead_id)",
    )
    issue_expr = """CASE
        WHEN opportunity_rows = 0 THEN 'missing_opportunity'
        WHEN won_rows > 0 AND lead_rows = 0 THEN 'win_without_lead'
        WHEN lead_rows > 1 THEN 'several_lead_rows'
    END"""
    classified_df = counts_df.selectExpr(
        "opportunity_id", f"{issue_expr} AS issue", *measures, "distinct_leads"
    )
    return classified_df.filter("issue IS NOT NULL")


def compute_month_coverage(
    advertising_df: DataFrame,
    compensation_df: DataFrame,
    spend_df: DataFrame,
    opportunities_df: DataFrame,
) -> DataFrame:
    """Return staged expense row counts and totals, the spend fact total, and wins per month."""
    expenses_df = union_by_name(
        _project_sheet_metrics(advertising_df, "advertising_rows"),
        _project_sheet_metrics(compensation_df, "compensation_rows"),
    )
    month_range_df = summarize(expenses_df, earliest="min(month)", latest="max(month)")
    month_offsets_df = derive(
        month_range_df,
        age="explode(sequence(0, int(months_between(latest, earliest))))",
    )
    combined_df = union_by_name(
        expenses_df,
        project(month_offsets_df, month="add_months(earliest, age)"),
        project(spend_df, month="month_date", modeled="total_spend"),
        project(opportunities_df.filter(WON), month=CLOSE_MONTH, wins="1"),
    )
    return summarize(
        combined_df.filter("month IS NOT NULL"),
        "month",
        **build_sum_measures("advertising_rows", "compensation_rows", "null_amounts"),
        booked_spend=f"CAST(sum(booked) AS {MONEY_TOTAL_TYPE})",
        modeled_spend=f"CAST(sum(modeled) AS {MONEY_TOTAL_TYPE})",
        **build_sum_measures("wins"),
    )


def repeated_id_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find lead and opportunity ids still duplicated after staging, and their differing columns."""
    model = open_model(spark, source)
    leads_df = staging.stg_leads(_get_rows_with_duplicate_ids(model, "leads"))
    opportunities_df = staging.stg_opportunities(
        _get_rows_with_duplicate_ids(model, "opportunities")
    )
    return union_by_name(
        find_conflicting_versions(leads_df, "lead_id").selectExpr(
            "'lead' AS entity", "*"
        ),
        find_conflicting_versions(opportunities_df, "opportunity_id").selectExpr(
            "'opportunity' AS entity", "*"
        ),
    )


def latest_lead_per_id(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate leads by id, keeping the version with the latest sales activity."""
    return get_latest_leads(open_model(spark, source)["typed_leads"])


def lead_link_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Find broken and many-to-one lead links that distort lifetime value and win counts."""
    model = open_model(spark, source)
    return find_link_issues(model["fact_opportunity"], model["fact_lead"])


def spend_month_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing, duplicate or unparseable spend by month, alongside the spend fact total."""
    model = open_model(spark, source)
    return compute_month_coverage(
        model["stg_advertising"],
        model["stg_compensation"],
        model["monthly_spend"],
        model["fact_opportunity"],
    )


def _get_rows_with_duplicate_ids(model: Model, table: str) -> DataFrame:
    """Return only raw rows with duplicate ids, to avoid parsing and comparing the rest."""
    raw_df = model.raw(table)
    id_column = RECORD_ID_COLUMNS[table]
    duplicate_ids_df = summarize(raw_df, id_column, copies="count(*)").filter(
        "copies > 1"
    )
    # Hashing a partition's duplicate ids takes far less memory and time than sorting its wide rows.
    hinted_df = duplicate_ids_df.hint("shuffle_hash")
    return salted_join(
        raw_df, hinted_df, [id_column], "left_semi", model.hot(table, id_column)
    )


def _project_sheet_metrics(sheet_df: DataFrame, count_column: str) -> DataFrame:
    amount_columns = [column for column in sheet_df.columns if column != "month"]
    return project(
        sheet_df,
        "month",
        f"1 AS {count_column}",
        null_amounts=" + ".join(f"int({amount} IS NULL)" for amount in amount_columns),
        booked=" + ".join(f"coalesce({amount}, 0)" for amount in amount_columns),
    )
