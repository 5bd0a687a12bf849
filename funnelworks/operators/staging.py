"""The two staging layers: parsing and deduplication, then type casting and normalization.

Deduplication runs after parsing and before normalization. Rows that differ only in date format are
deduplicated, while rows that differ in stage spelling are not, so ids are not guaranteed unique.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from funnelworks.functions.lists import parse_canonical_list, canonical_list
from funnelworks.operators import cleansing
from funnelworks.operators.frames import derive, project
from funnelworks.sources.schemas import LIST_COLUMNS

# Default values for lead fields that are missing in the CRM.
LEAD_DEFAULTS = {"predicted_sales": 0.0, "location_count": 1}

# Staged lead columns that are excluded from the lead fact table.
LEAD_DETAIL_COLUMNS = (
    "sales_call_count",
    "sales_text_count",
    "sales_email_count",
    "first_sales_call_date",
    "first_text_sent_date",
    "first_meeting_booked_date",
    "last_sales_call_date",
    "last_sales_activity_date",
    "last_sales_email_date",
    *LIST_COLUMNS,
)

TYPED_OPPORTUNITY_COLUMNS = (
    "opportunity_id",
    "stage_name",
    "lost_reason",
    "source_channel",
    "created_ts",
    "demo_set_ts",
    "demo_held_ts",
    "close_ts",
    "account_id",
)

SPEND_AMOUNT_COLUMNS = ("advertising", "outbound_comp", "inbound_comp")


def parse_leads(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the form date, two numeric and three list columns of raw leads, keeping all rows."""
    return cleansing.clean_list_columns(_parse_lead_scalars(raw, strict), LIST_COLUMNS)


def parse_opportunities(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Repair the century in raw opportunities' demo set and close dates, keeping all rows."""
    return cleansing.repair_century(raw, ["demo_set_date", "close_date"], strict)


def stg_leads(
    raw: DataFrame, strict: bool = False, unused_columns: Collection[str] = ()
) -> DataFrame:
    """Parse raw leads as in `parse_leads` and deduplicate them.

    Lists are compared as canonical strings and converted to arrays afterwards, so queries that do
    not select them skip the conversion. For `unused_columns`, see `cleansing.drop_duplicate_rows`.
    """
    canonical_exprs = {column: canonical_list(column) for column in LIST_COLUMNS}
    parsed_df = derive(_parse_lead_scalars(raw, strict), **canonical_exprs)
    deduplicated_df = cleansing.drop_duplicate_rows(parsed_df, unused_columns)
    return derive(
        deduplicated_df,
        **{column: parse_canonical_list(column) for column in LIST_COLUMNS}
    )


def stg_opportunities(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and deduplicate raw opportunities."""
    return cleansing.drop_duplicate_rows(parse_opportunities(raw, strict))


def stg_advertising(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the month and amount columns of the advertising sheet."""
    return parse_sheet(raw, ["advertising"], strict)


def stg_compensation(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the month and amount columns of the sales compensation sheet."""
    return parse_sheet(raw, ["outbound_sales_team", "inbound_sales_team"], strict)


def parse_sheet(
    raw: DataFrame, amount_columns: list[str], strict: bool = False
) -> DataFrame:
    """Parse the `month` and amount columns of a finance sheet, keeping duplicate rows."""
    return cleansing.clean_currency(
        cleansing.clean_month_labels(raw, ["month"], strict), amount_columns
    )


def typed_leads(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast timestamps, normalize labels, fill defaults and drop activity details in staged leads."""
    selected_df = staged_df.selectExpr(
        "lead_id",
        "CAST(form_submission_date AS TIMESTAMP_NTZ) AS form_submission_ts",
        "first_meeting_booked_date AS first_meeting_booked_ts",
        "last_sales_activity_date AS last_sales_activity_ts",
        "predicted_sales",
        "status",
        "connected_with_decision_maker AS connected_with_dm",
        "marketplaces_used AS marketplaces_used_raw",
        "online_ordering_used AS online_ordering_raw",
        "cuisine_types AS cuisine_raw",
        "location_count",
        "converted_opportunity_id",
    )
    timestamp_columns = ["first_meeting_booked_ts", "last_sales_activity_ts"]
    list_columns = ["marketplaces_used_raw", "online_ordering_raw", "cuisine_raw"]
    return (
        selected_df.transform(cleansing.coerce_timestamps, timestamp_columns, strict)
        .transform(cleansing.normalize_labels, ["status", "connected_with_dm"])
        .transform(cleansing.lists_to_text, list_columns)
        .transform(cleansing.fill_defaults, LEAD_DEFAULTS)
    )


def with_opportunity_types(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the typed columns to staged opportunities, keeping all other columns.

    The scheduled demo time is used as the held timestamp because the manual flag is unreliable.
    """
    aliased_df = derive(
        staged_df,
        lost_reason="lost_reason_c",
        source_channel="how_did_you_hear_about_us_c",
        created_ts="created_date",
        demo_set_ts="CAST(demo_set_date AS TIMESTAMP_NTZ)",
        demo_held_ts="demo_time",
        close_ts="CAST(close_date AS TIMESTAMP_NTZ)",
    )
    typed_df = cleansing.coerce_timestamps(
        aliased_df, ["created_ts", "demo_held_ts"], strict
    )
    return cleansing.normalize_labels(
        typed_df, ["stage_name", "lost_reason", "source_channel"]
    )


def typed_opportunities(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast timestamps, normalize labels and drop free-text notes in staged opportunities."""
    return with_opportunity_types(staged_df, strict).selectExpr(
        *TYPED_OPPORTUNITY_COLUMNS
    )


def monthly_spend(advertising_df: DataFrame, compensation_df: DataFrame) -> DataFrame:
    """Full outer join the staged sheets on month, fill null amounts with 0 and add their total.

    Rows are not aggregated first, so a month duplicated in one sheet duplicates the other sheet's
    amounts. `economics.compute_booked_spend` counts each row once instead.
    """
    joined_df = project(
        advertising_df.join(compensation_df, "month", "full"),
        month_date="month",
        advertising="coalesce(advertising, 0.00)",
        outbound_comp="coalesce(outbound_sales_team, 0.00)",
        inbound_comp="coalesce(inbound_sales_team, 0.00)",
    )
    return derive(joined_df, total_spend=" + ".join(SPEND_AMOUNT_COLUMNS))


def _parse_lead_scalars(raw: DataFrame, strict: bool) -> DataFrame:
    return (
        raw.transform(cleansing.repair_century, ["form_submission_date"], strict)
        .transform(cleansing.clean_decimal_commas, ["predicted_sales"])
        .transform(cleansing.clean_whole_numbers, ["location_count"])
    )
