"""Date validation before a strict rebuild: quarantine raw rows with unparseable dates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.parsing import (
    local_time,
    month_label,
    short_date,
    is_unparseable,
)
from funnelworks.functions.sqltext import literal
from funnelworks.operators.frames import project, union_by_name, summarize
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.plans.parallel import run_concurrently
from funnelworks.sources.schemas import RECORD_ID_COLUMNS
from funnelworks.sources.store import Store

log = logging.getLogger(__name__)

# The raw columns that a rebuild parses as dates, mapped to their parsers.
DATE_RULES = {
    "leads": {
        "form_submission_date": short_date,
        "first_meeting_booked_date": local_time,
        "last_sales_activity_date": local_time,
    },
    "opportunities": {
        "created_date": local_time,
        "demo_set_date": short_date,
        "demo_time": local_time,
        "close_date": short_date,
    },
    "expenses_advertising": {"month": month_label},
    "expenses_salary_and_commissions": {"month": month_label},
}


class UnreadableDates(ValueError):
    """Raised when the extracts contain dates that a strict rebuild cannot parse."""


def strict_date_gate(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine every raw row with an unparseable date, and return the invalid values.

    Full rows are written to `quarantine_<table>`, and no warehouse table is modified. The
    outcome is logged. A strict rebuild succeeds if and only if the result is empty.
    """
    violations_df, _ = _validate_dates(open_model(spark, source), Store(spark, target))
    group_keys = ("table_name", "column_name", "record_id", "raw_value")
    return summarize(violations_df, *group_keys, row_count="count(*)")


def require_valid_dates(model: Model, store: Store) -> None:
    """Run date validation and raise `UnreadableDates` if any date is unparseable."""
    _, error_message = _validate_dates(model, store)
    if error_message:
        raise UnreadableDates(error_message)


def _validate_dates(model: Model, store: Store) -> tuple[DataFrame, str | None]:
    """Quarantine invalid rows and return the unparseable values and an error message, if any."""
    violations_by_table = run_concurrently(
        model.spark,
        lambda table: _quarantine_invalid_rows(model, store, table),
        DATE_RULES,
    )
    violations_df = union_by_name(*violations_by_table.values())
    example = violations_df.first()
    if example is None:
        log.info("Date gate passed")
        return violations_df, None
    error_message = (
        f"Date gate failed, for example on {example.raw_value!r} in "
        f"{example.table_name}.{example.column_name}; see {store.root}/quarantine_*"
    )
    log.warning(error_message)
    return violations_df, error_message


def _quarantine_invalid_rows(model: Model, store: Store, table: str) -> DataFrame:
    invalid_conditions = {
        name: is_unparseable(name, parser(name))
        for name, parser in DATE_RULES[table].items()
    }
    invalid_rows_df = model.raw(table).filter(" OR ".join(invalid_conditions.values()))
    invalid_values_df = project(
        store.replace(f"quarantine_{table}", invalid_rows_df),
        table_name=literal(table),
        record_id=RECORD_ID_COLUMNS.get(table, "string(NULL)"),
        **{
            name: f"if({condition}, {name}, NULL)"
            for name, condition in invalid_conditions.items()
        },
    )
    unpivoted_df = invalid_values_df.unpivot(
        ["table_name", "record_id"], None, "column_name", "raw_value"
    )
    return unpivoted_df.filter("raw_value IS NOT NULL")
