"""The conformed layer: two dimension tables and three fact tables."""

from pyspark.sql import DataFrame

from funnelworks.functions.keywords import CHANNEL_RULES, OTHER, REASON_RULES, Rules
from funnelworks.operators import staging
from funnelworks.operators.cleansing import fill_defaults
from funnelworks.operators.rules import classify_by_keywords, with_lifecycle_dates

OPPORTUNITY_FACT_COLUMNS = (
    "opportunity_id",
    "account_id",
    "stage_name",
    "source_channel",
    "created_date",
    "demo_set_date",
    "demo_held_date",
    "close_date",
    "opp_start_date",
    "loss_reason_group",
)


def dim_channel(typed_df: DataFrame, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """Map each distinct source channel in the typed opportunities to its channel group."""
    keys_df = _select_distinct_keys(typed_df, "source_channel", "channel_key")
    return classify_by_keywords(keys_df, "channel_key", rules, "channel_group")


def dim_reason(typed_df: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """Map each distinct loss reason in the typed opportunities to its reason group."""
    keys_df = _select_distinct_keys(typed_df, "lost_reason", "reason_key")
    return classify_by_keywords(keys_df, "reason_key", rules, "reason_group")


def fact_lead(typed_df: DataFrame) -> DataFrame:
    """Select the lead attributes used in reports, one row per typed lead."""
    return typed_df.selectExpr(
        "lead_id",
        "date(form_submission_ts) AS form_submission_date",
        "status",
        "connected_with_dm",
        "location_count",
        "predicted_sales",
        "converted_opportunity_id",
    )


def with_fact_columns(typed_df: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """Add lifecycle dates and the loss reason group to typed opportunities."""
    return with_reason_group(with_lifecycle_dates(typed_df), rules)


def with_reason_group(typed_df: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """Add `loss_reason_group`. A missing reason defaults to OTHER, regardless of stage."""
    classified_df = classify_by_keywords(
        typed_df, "lost_reason", rules, "loss_reason_group"
    )
    return fill_defaults(classified_df, {"loss_reason_group": OTHER})


def fact_opportunity(typed_df: DataFrame, rules: Rules = REASON_RULES) -> DataFrame:
    """Build the opportunity lifecycle fact table, one row per typed opportunity row."""
    return with_fact_columns(typed_df, rules).selectExpr(*OPPORTUNITY_FACT_COLUMNS)


def conform_opportunities(
    staged_df: DataFrame, rules: Rules = REASON_RULES
) -> DataFrame:
    """Add the typed and fact columns to staged opportunities, keeping all rows and columns."""
    return with_reason_group(with_types_and_dates(staged_df), rules)


def with_types_and_dates(staged_df: DataFrame) -> DataFrame:
    """Apply the steps of `conform_opportunities` that do not depend on keyword rules."""
    return with_lifecycle_dates(staging.with_opportunity_types(staged_df))


def fact_spend(monthly_spend_df: DataFrame) -> DataFrame:
    """Build the spend fact table from the monthly spend columns that reports rely on."""
    return monthly_spend_df.selectExpr(
        "month_date", *staging.SPEND_AMOUNT_COLUMNS, "total_spend"
    )


def _select_distinct_keys(df: DataFrame, column: str, key: str) -> DataFrame:
    return df.selectExpr(f"{column} AS {key}").filter(f"{key} IS NOT NULL").distinct()
