"""Business rules implemented as DataFrame transformations."""

from pyspark.sql import DataFrame

from funnelworks.functions.keywords import CHANNEL_RULES, OTHER, Rules, keyword_group
from funnelworks.functions.lifecycle import DEMO_HELD, DEMO_SET, LOST, WON
from funnelworks.functions.sqltext import identifier, literal
from funnelworks.operators.frames import derive
from funnelworks.operators.rule_table import RuleTable, apply_rule_table
from funnelworks.settings import REPORTING_PERIOD, Period


def in_period(
    rows: DataFrame, column: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Filter to rows whose date or timestamp falls within the period, excluding nulls."""
    return rows.filter(period.covers(identifier(column)))


def classify_by_keywords(
    rows: DataFrame,
    column: str,
    rules: Rules | RuleTable,
    output_column: str,
    default: str = OTHER,
) -> DataFrame:
    """Add `output_column`: the group of the first rule matching the normalized text in `column`."""
    if isinstance(rules, RuleTable):
        classified_df = apply_rule_table(
            rows, column, rules.rows, group="_group", rule_id="_rule"
        )
        group_expr = (
            f"if(_rule IS NULL AND _group IS NOT NULL, {literal(default)}, _group)"
        )
        return derive(classified_df, **{output_column: group_expr}).drop(
            "_group", "_rule"
        )
    return derive(
        rows, **{output_column: keyword_group(identifier(column), rules, default)}
    )


def with_channel_group(fact_df: DataFrame, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """Add `channel_group`, which is null for a null source.

    This is equivalent to a lookup in the channel dimension. That dimension grows with the free
    text and its keys are heavily skewed, so applying the rules directly is faster than joining it.
    """
    return classify_by_keywords(fact_df, "source_channel", rules, "channel_group")


def with_lifecycle_dates(typed: DataFrame) -> DataFrame:
    """Add date columns for the four lifecycle timestamps, plus the opportunity start date.

    The start date is the demo booking date, even if the record was created later. It falls back
    to the creation date.
    """
    return derive(
        typed,
        created_date="date(created_ts)",
        demo_set_date="date(demo_set_ts)",
        demo_held_date="date(demo_held_ts)",
        close_date="date(close_ts)",
        opp_start_date="date(coalesce(demo_set_ts, created_ts))",
    )


def with_demo_flags(fact_df: DataFrame) -> DataFrame:
    """Add `demos_set` and `demos_held` as 0/1 flags for summing. A held demo also counts as set."""
    return derive(
        fact_df, demos_set=_flag_expr(DEMO_SET), demos_held=_flag_expr(DEMO_HELD)
    )


def with_outcome_flags(fact_df: DataFrame) -> DataFrame:
    """Add `closed_won` and `closed_lost` as 0/1 flags for summing."""
    return derive(fact_df, closed_won=_flag_expr(WON), closed_lost=_flag_expr(LOST))


def _flag_expr(condition: str) -> str:
    return f"if({condition}, 1, 0)"
