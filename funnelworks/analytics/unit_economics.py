"""Unit economics: customer acquisition cost (CAC) and lifetime value (LTV)."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import CYCLE_DAYS, LOST, WON
from funnelworks.functions.parsing import label
from funnelworks.operators import economics, periods, staging
from funnelworks.operators.economics import MONEY_TOTAL_TYPE
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.operators.rules import with_channel_group
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.settings import DealValue

_START_QUARTER = "trunc(opp_start_date, 'quarter') AS quarter"


def compute_cac_ltv(deals: DataFrame, costs: DataFrame, *keys: str) -> DataFrame:
    """Compute spend, wins, average LTV, CAC and LTV-to-CAC by non-null `month` and `keys`.

    `deals` has one row per deal with its `ltv`. `costs` has any number of rows with a `spend`.
    """
    combined = union_by_name(
        deals.select("month", *keys, "ltv"), costs.select("month", *keys, "spend")
    )
    metrics = summarize(
        combined.filter("month IS NOT NULL"),
        "month",
        *keys,
        spend=f"CAST(sum(spend) AS {MONEY_TOTAL_TYPE})",
        wins="count(ltv)",
        avg_ltv_12m="avg(ltv)",
        cac="try_divide(double(sum(spend)), count(ltv))",
    )
    return derive(metrics, ltv_to_cac="try_divide(avg_ltv_12m, cac)")


def compute_payback_period(
    deals: DataFrame, costs: DataFrame, value: DealValue
) -> DataFrame:
    """Compute CAC payback in months, for each month and its trailing three-month window."""
    monthly = project(
        compute_cac_ltv(deals, costs),
        "month",
        "wins",
        "spend",
        new_monthly_revenue=f"coalesce(wins * avg_ltv_12m / {value.months}, 0)",
    )
    # Each month also contributes to the windows of the next two, which may have no rows.
    exploded = derive(monthly, age="explode(array(0, 1, 2))")
    trailing = summarize(
        derive(exploded, month="add_months(month, age)"),
        "month",
        own="max(struct(wins, spend, new_monthly_revenue)) FILTER (WHERE age = 0)",
        trailing_payback_months=_payback_months(
            "sum(spend)", "sum(new_monthly_revenue)"
        ),
    )
    return trailing.filter("own IS NOT NULL").selectExpr(
        "month",
        "own.*",
        f"{_payback_months('own.spend', 'own.new_monthly_revenue')} AS payback_months",
        "trailing_payback_months",
    )


def compute_sales_velocity(
    opportunities: DataFrame, leads: DataFrame, value: DealValue
) -> DataFrame:
    """Compute deals * win rate * deal value / cycle length per start quarter and channel group."""
    deals = project(
        opportunities,
        _START_QUARTER,
        "channel_group",
        won=f"coalesce({WON}, false)",
        lost=LOST,
        cycle=f"if({WON} AND {CYCLE_DAYS} >= 0, {CYCLE_DAYS}, NULL)",
    )
    win_values = economics.aggregate_win_values(
        opportunities, leads, value, _START_QUARTER, "channel_group"
    )
    factors = summarize(
        union_by_name(deals, win_values).filter("quarter IS NOT NULL"),
        "quarter",
        "channel_group",
        opportunities="count(won)",
        win_rate="try_divide(count_if(won), count_if(won OR lost))",
        avg_deal_value="sum(won_rows * ltv) / sum(won_rows)",
        avg_cycle_days="avg(cycle)",
    )
    expected_value = "opportunities * win_rate * avg_deal_value"
    return derive(factors, velocity=f"try_divide({expected_value}, avg_cycle_days)")


def won_deal_value(
    spark: SparkSession, source: Source, value: DealValue | None = None
) -> DataFrame:
    """Estimate monthly revenue and lifetime value for each won opportunity and linked lead.

    `value` sets the fee, take rate and lifetime in months. It defaults to the model's settings.
    """
    model = open_model(spark, source)
    return economics.won_deal_value(
        model.opportunities(),
        model["fact_lead"],
        value or model.value,
        model.hot("leads", "converted_opportunity_id"),
    )


def ltv_to_cac(spark: SparkSession, source: Source) -> DataFrame:
    """Compare lifetime value with acquisition cost per close month and channel group."""
    return economics.ltv_to_cac(open_model(spark, source)["cac_ltv"])


def cac_ltv_counted_once(spark: SparkSession, source: Source) -> DataFrame:
    """Report CAC and LTV without double-counting deals or expense lines."""
    model = open_model(spark, source)
    return economics.compute_deduplicated_cac_ltv(
        _load_distinct_deals(model), _load_booked_spend(model)
    )


def report_period_economics(spark: SparkSession, source: Source) -> DataFrame:
    """Report spend, wins, CAC and LTV for every named reporting period."""
    model = open_model(spark, source)
    wins = economics.aggregate_win_values(
        model["fact_opportunity"], model["fact_lead"], model.value, "close_date AS dt"
    )
    report = periods.build_spend_per_win_report(
        model["fact_spend"],
        project(wins, "dt", "pairs", wins="won_rows", worth="pairs * ltv"),
        avg_ltv_12m="sum(worth) / sum(pairs)",
    )
    metrics = report.over_each(model.raw("report_periods"))
    return derive(metrics, ltv_to_cac="try_divide(avg_ltv_12m, naive_cac)")


def cac_payback(spark: SparkSession, source: Source) -> DataFrame:
    """Report the CAC payback period, in months, for each month's new customers."""
    model = open_model(spark, source)
    return compute_payback_period(
        _load_distinct_deals(model), _load_booked_spend(model), model.value
    )


def channel_cac(spark: SparkSession, source: Source) -> DataFrame:
    """Report CAC per channel group from invoice lines tagged by source.

    Untagged spend and deals without a source are both assigned to the null group.
    """
    model = open_model(spark, source)
    invoice_lines = project(
        staging.parse_sheet(model.raw("expenses_by_channel"), ["amount"]),
        "month",
        source_channel=label("source_text"),
        spend="coalesce(amount, 0)",
    )
    costs = with_channel_group(invoice_lines, model.channel_rules).drop(
        "source_channel"
    )
    return compute_cac_ltv(_load_distinct_deals(model), costs, "channel_group")


def inbound_outbound_economics(spark: SparkSession, source: Source) -> DataFrame:
    """Compare inbound and outbound sales by month. Advertising counts as an inbound cost."""
    model = open_model(spark, source)
    costs = project(
        _load_booked_spend(model),
        "month",
        outbound="outbound_sales_team",
        inbound="inbound_sales_team + advertising",
    ).unpivot("month", None, "team", "spend")
    # Emit each deal for both teams, with a null LTV for one, so both teams appear in every month.
    deals = project(
        _load_distinct_deals(model),
        "month",
        outbound="if(channel_group <=> 'OUTBOUND', ltv, NULL)",
        inbound="if(channel_group <=> 'OUTBOUND', NULL, ltv)",
    ).unpivot("month", None, "team", "ltv")
    by_team = compute_cac_ltv(deals, costs, "team")
    return derive(
        by_team, spend="coalesce(spend, 0)", cac="if(wins > 0, coalesce(cac, 0), NULL)"
    )


def sales_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the lifetime value that each channel group produces per day of sales cycle."""
    model = open_model(spark, source)
    return compute_sales_velocity(
        model.opportunities(), model["fact_lead"], model.value
    )


def _load_distinct_deals(model: Model) -> DataFrame:
    return economics.get_distinct_won_deals(
        model.opportunities(), model["fact_lead"], model.value
    )


def _load_booked_spend(model: Model) -> DataFrame:
    return economics.compute_booked_spend(
        model["stg_advertising"], model["stg_compensation"]
    )


def _payback_months(spend: str, revenue: str) -> str:
    return f"if({revenue} > 0, double({spend}) / {revenue}, NULL)"
