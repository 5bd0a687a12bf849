"""Column-level profiling of the raw tables. Counts include duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from funnelworks.functions.lists import parse_list
from funnelworks.functions.parsing import (
    decimal_comma,
    label,
    money,
    is_unparseable,
    whole_number,
)
from funnelworks.functions.sqltext import identifier, literal
from funnelworks.operators.frames import (
    create_literal_df,
    derive,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.plans.model import Source, open_model
from funnelworks.sources.schemas import EXTRACTS, LIST_COLUMNS

# The raw columns where unparseable values raise no error, mapped to their parsers.
LENIENT_RULES = {
    "leads": {
        "predicted_sales": decimal_comma,
        "location_count": whole_number,
        **dict.fromkeys(LIST_COLUMNS, parse_list),
    },
    "expenses_advertising": {"advertising": money},
    "expenses_salary_and_commissions": {
        "outbound_sales_team": money,
        "inbound_sales_team": money,
    },
}


def profile_completeness(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and blank counts and maximum string length in one pass."""
    profile_exprs = []
    for name, data_type in df.dtypes:
        column = identifier(name)
        string_expr = column if data_type == "string" else "string(NULL)"
        profile_exprs.append(f"""named_struct(
                'column_name', {literal(name)},
                'row_count', count(*),
                'null_count', count(*) - count({column}),
                'blank_count', count(if(trim({string_expr}) = '', 1, NULL)),
                'max_length', max(length({string_expr})))""")
    return summarize(df, columns=f"array({', '.join(profile_exprs)})").selectExpr(
        "inline(columns)"
    )


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return the values that make up at least `min_share` of each string column's non-null rows.

    Counting every id would shuffle the whole column. Instead, a fixed-size Misra-Gries sketch
    finds a superset of the frequent values, and a second pass counts only those candidates.
    """

    def find_candidates(name: str) -> DataFrame:
        sketch_df = df.filter(f"{identifier(name)} IS NOT NULL").freqItems(
            [name], min_share / 2
        )
        items_df = sketch_df.toDF("items")
        return project(
            items_df,
            column_name=literal(name),
            value="explode(items)",
            candidate="true",
        )

    keys = ["column_name", "value"]
    unpivoted_df = df.unpivot([], None, *keys).filter("value IS NOT NULL")
    # Safe to broadcast: each sketch contains at most 2 / min_share values.
    flagged_df = unpivoted_df.join(
        broadcast(union_by_name(*map(find_candidates, df.columns))), keys, "left"
    )
    masked_df = derive(flagged_df, value="if(candidate, value, NULL)")
    counts_df = summarize(masked_df, *keys, approx_count="count(*)")
    with_totals_df = derive(
        counts_df, total="sum(approx_count) OVER (PARTITION BY column_name)"
    )
    return with_totals_df.filter(
        f"value IS NOT NULL AND approx_count / total >= {literal(min_share)}"
    )


def read_raw_extracts(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the four extracts against their schemas and profile each column's completeness."""
    model = open_model(spark, source)
    return union_by_name(
        *(
            profile_completeness(model.raw(table)).selectExpr(
                f"{literal(table)} AS table_name", "*"
            )
            for table in EXTRACTS
        )
    )


def silent_default_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the numbers, amounts and lists that cleaning silently replaces with a default.

    Includes each column's most frequent unparseable value to help prioritize fixes.
    """
    model = open_model(spark, source)
    group_keys = ("table_name", "column_name")
    audited_columns = [
        (table, column)
        for table, parsers in LENIENT_RULES.items()
        for column in parsers
    ]
    audit_df = union_by_name(
        create_literal_df(
            spark, audited_columns, table_name="STRING", column_name="STRING"
        ),
        *(_audit_values(model.raw(table), table) for table in LENIENT_RULES),
    )
    value_counts_df = summarize(
        audit_df, *group_keys, "bad_text", **build_sum_measures("row_count", "missing")
    )
    invalid_count_expr = "if(bad_text IS NULL, 0, row_count)"
    return summarize(
        value_counts_df,
        *group_keys,
        **build_sum_measures("row_count", "missing"),
        unreadable=f"sum({invalid_count_expr})",
        top_unreadable=f"min(struct(-{invalid_count_expr}, bad_text)).bad_text",
        top_count=f"max({invalid_count_expr})",
    )


def frequent_values(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find frequent converted opportunity ids, accounts, source values and loss reasons."""
    model = open_model(spark, source)
    links_df = model.raw("leads").select("converted_opportunity_id")
    label_exprs = {
        column: label(column)
        for column in ("how_did_you_hear_about_us_c", "lost_reason_c")
    }
    opportunities_df = project(model.raw("opportunities"), "account_id", **label_exprs)
    return union_by_name(
        find_heavy_hitters(links_df, min_share),
        find_heavy_hitters(opportunities_df, min_share),
    )


def _audit_values(raw_df: DataFrame, table: str) -> DataFrame:
    """Return one row per audited value, with a `missing` flag and the raw text if unparseable."""
    audit_structs = ", ".join(
        f"""named_struct(
            'column_name', {literal(column)},
            'missing', int({column} IS NULL),
            'bad_text', if({is_unparseable(column, parser(column))}, {column}, NULL))"""
        for column, parser in LENIENT_RULES[table].items()
    )
    return project(
        raw_df,
        f"inline(array({audit_structs}))",
        table_name=literal(table),
        row_count="1",
    )
