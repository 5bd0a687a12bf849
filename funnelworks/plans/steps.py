"""Jobs that run a single cleansing step or business rule over a whole table.

Each job shows one step's output on real data alongside the record ID. Use them to trace an
unexpected value back to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lists import register_list_cleaner
from funnelworks.operators import cleansing, rules, staging
from funnelworks.operators.rule_table import apply_rule_table
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import REPORTING_PERIOD, Period
from funnelworks.sources.schemas import LIST_COLUMNS, RECORD_ID_COLUMNS


def drop_duplicate_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Remove exact duplicates from the raw opportunities."""
    return cleansing.drop_duplicate_rows(open_model(spark, source).raw("opportunities"))


def repair_century(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Parse each raw opportunity's demo set date and close date, correcting the century."""
    columns = ["demo_set_date", "close_date"]
    return cleansing.repair_century(
        _raw(spark, source, "opportunities", *columns), columns, strict
    )


def coerce_timestamps(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Parse each raw opportunity's creation time and demo time as timestamps."""
    columns = ["created_date", "demo_time"]
    raw_df = _raw(spark, source, "opportunities", *columns)
    return cleansing.coerce_timestamps(raw_df, columns, strict)


def normalize_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Trim and uppercase each raw opportunity's stage, loss reason and source."""
    columns = ["stage_name", "lost_reason_c", "how_did_you_hear_about_us_c"]
    return cleansing.normalize_labels(
        _raw(spark, source, "opportunities", *columns), columns
    )


def clean_decimal_commas(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw lead's predicted sales as a number."""
    sales_df = _raw(spark, source, "leads", "predicted_sales")
    return cleansing.clean_decimal_commas(sales_df, ["predicted_sales"])


def clean_whole_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw lead's location count as an integer."""
    counts_df = _raw(spark, source, "leads", "location_count")
    return cleansing.clean_whole_numbers(counts_df, ["location_count"])


def clean_list_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the raw leads' three list columns as arrays and register `clean_str_array` for SQL."""
    register_list_cleaner(spark)
    return cleansing.clean_list_columns(
        _raw(spark, source, "leads", *LIST_COLUMNS), LIST_COLUMNS
    )


def lists_to_text(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize the raw leads' three list columns as uppercase JSON, as in the typed layer."""
    arrays_df = cleansing.clean_list_columns(
        _raw(spark, source, "leads", *LIST_COLUMNS), LIST_COLUMNS
    )
    return cleansing.lists_to_text(arrays_df, LIST_COLUMNS)


def fill_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing or unparseable values in the raw leads' two numeric columns with defaults."""
    parsed_df = staging.parse_leads(open_model(spark, source).raw("leads"))
    numeric_df = parsed_df.select("lead_id", *staging.LEAD_DEFAULTS)
    return cleansing.fill_defaults(numeric_df, staging.LEAD_DEFAULTS)


def in_period(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Filter the opportunity fact to rows that start in `period` and count toward its funnel."""
    return rules.in_period(
        open_model(spark, source)["fact_opportunity"], "opp_start_date", period
    )


def with_lifecycle_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Add the fact's lifecycle dates to the typed opportunities, derived from their timestamps."""
    return rules.with_lifecycle_dates(open_model(spark, source)["typed_opportunities"])


def with_demo_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Add the demo set and demo held flags to the opportunity fact."""
    return rules.with_demo_flags(open_model(spark, source)["fact_opportunity"])


def with_outcome_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Add the won and lost flags to the opportunity fact."""
    return rules.with_outcome_flags(open_model(spark, source)["fact_opportunity"])


def classify_by_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each opportunity's source and loss reason using the `keyword_rules` table."""
    model = open_model(spark, source)
    df = model["typed_opportunities"]
    columns = ["opportunity_id"]
    for rule_set, text_column in (
        ("channel", "source_channel"),
        ("reason", "lost_reason"),
    ):
        rules_df = model.raw("keyword_rules").filter(f"rule_set = '{rule_set}'")
        group_column = f"{rule_set}_group"
        rule_id_column = f"{rule_set}_rule_id"
        df = apply_rule_table(
            df, text_column, rules_df, group=group_column, rule_id=rule_id_column
        )
        columns += [text_column, group_column, rule_id_column]
    return df.selectExpr(*columns)


def _raw(spark: SparkSession, source: Source, table: str, *columns: str) -> DataFrame:
    return (
        open_model(spark, source)
        .raw(table)
        .selectExpr(RECORD_ID_COLUMNS[table], *columns)
    )
