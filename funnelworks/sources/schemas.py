"""Explicit schemas for the raw tables. All columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OPPORTUNITY_COLUMNS = {
    "opportunity_id": _TEXT,
    "stage_name": _TEXT,
    "lost_reason_c": _TEXT,
    "closed_lost_notes_c": _TEXT,
    "business_issue_c": _TEXT,
    "how_did_you_hear_about_us_c": _TEXT,
    "created_date": _TEXT,
    "demo_held": _FLAG,
    "demo_set_date": _TEXT,
    "demo_time": _TEXT,
    "close_date": _TEXT,
    "last_sales_call_date_time": _TEXT,
    "account_id": _TEXT,
}

# The next full snapshot of opportunities, which can be used in place of the initial extract.
LATER_OPPORTUNITIES = "opportunities_later"

RAW_SCHEMAS = {
    "leads": _build_schema(
        lead_id=_TEXT,
        form_submission_date=_TEXT,
        sales_call_count=_LONG,
        sales_text_count=_LONG,
        sales_email_count=_LONG,
        first_sales_call_date=_TEXT,
        first_text_sent_date=_TEXT,
        first_meeting_booked_date=_TEXT,
        last_sales_call_date=_TEXT,
        last_sales_activity_date=_TEXT,
        last_sales_email_date=_TEXT,
        predicted_sales=_TEXT,
        marketplaces_used=_TEXT,
        online_ordering_used=_TEXT,
        cuisine_types=_TEXT,
        location_count=_TEXT,
        connected_with_decision_maker=_FLAG,
        status=_TEXT,
        converted_opportunity_id=_TEXT,
    ),
    "opportunities": _build_schema(**_OPPORTUNITY_COLUMNS),
    "expenses_advertising": _build_schema(month=_TEXT, advertising=_TEXT),
    "expenses_salary_and_commissions": _build_schema(
        month=_TEXT, outbound_sales_team=_TEXT, inbound_sales_team=_TEXT
    ),
    "opportunity_changes": _build_schema(
        change_id=_LONG,
        changed_at=_TIME,
        received_at=_TIME,
        is_deleted=_FLAG,
        **_OPPORTUNITY_COLUMNS,
    ),
    "lead_touches": _build_schema(
        touch_id=_LONG,
        lead_id=_TEXT,
        touched_at=_TIME,
        touch_type=_TEXT,
        source_text=_TEXT,
        rep_id=_LONG,
    ),
    "expenses_by_channel": _build_schema(month=_TEXT, source_text=_TEXT, amount=_TEXT),
    "keyword_rules": _build_schema(
        rule_id=_LONG,
        rule_set=_TEXT,
        priority=IntegerType(),
        keyword=_TEXT,
        group_name=_TEXT,
    ),
    "report_periods": _build_schema(
        period_name=_TEXT, start_date=DateType(), end_date=DateType()
    ),
    LATER_OPPORTUNITIES: _build_schema(**_OPPORTUNITY_COLUMNS),
}

# The four extracts that the warehouse is built from; the other tables are supplementary feeds.
EXTRACTS = (
    "leads",
    "opportunities",
    "expenses_advertising",
    "expenses_salary_and_commissions",
)

RECORD_ID_COLUMNS = {"leads": "lead_id", "opportunities": "opportunity_id"}
LIST_COLUMNS = ("marketplaces_used", "online_ordering_used", "cuisine_types")
