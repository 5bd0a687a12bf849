"""Customer lifetime value (LTV) and acquisition cost (CAC).

`opportunities` is the opportunity fact with its `channel_group`, and `leads` is the lead fact. A
won deal is attributed to its close date and valued from the predicted sales of its linked leads.
"""

from pyspark.sql import DataFrame

from funnelworks.functions.lifecycle import CLOSE_MONTH, WON
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.operators.skew import HotKeys, salted_join
from funnelworks.settings import DEFAULT_DEAL_VALUE, DealValue

MONEY_TOTAL_TYPE = "DECIMAL(24, 2)"


def won_deal_value(
    opportunities: DataFrame,
    leads: DataFrame,
    deal_value: DealValue = DEFAULT_DEAL_VALUE,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Estimate revenue and LTV for each pair of won opportunity row and linked lead row.

    A won row with no linked lead appears once and is valued at the fee alone.
    """
    wins = won_rows(opportunities)
    linked_leads = get_linked_leads(leads)
    return compute_pair_values(
        salted_join(linked_leads, wins, ["opportunity_id"], "right", hot_keys),
        deal_value,
    )


def won_rows(opportunities: DataFrame) -> DataFrame:
    """Return the id, close month and channel group of each won opportunity row."""
    wins = opportunities.filter(WON)
    return wins.selectExpr("opportunity_id", f"{CLOSE_MONTH} AS month", "channel_group")


def get_linked_leads(leads: DataFrame) -> DataFrame:
    """Return the id, predicted sales and `opportunity_id` of each lead row linked to a deal."""
    linked_leads = leads.filter("converted_opportunity_id IS NOT NULL")
    return project(
        linked_leads,
        "lead_id",
        "predicted_sales",
        opportunity_id="converted_opportunity_id",
    )


def compute_pair_values(
    pairs: DataFrame, deal_value: DealValue = DEFAULT_DEAL_VALUE
) -> DataFrame:
    """Estimate revenue and LTV for the result of joining `won_rows` with `get_linked_leads`."""
    return project(
        pairs,
        "opportunity_id",
        "lead_id",
        "month",
        "channel_group",
        est_monthly_rev=deal_value.monthly_revenue("predicted_sales"),
        est_ltv_12m=deal_value.lifetime_value("predicted_sales"),
    )


def aggregate_win_values(
    opportunities: DataFrame, leads: DataFrame, deal_value: DealValue, *keys: str
) -> DataFrame:
    """Return `won_deal_value` aggregated by opportunity id and the `keys` expressions.

    `won_rows` counts the fact rows, `pairs` counts their rows in `won_deal_value`, and `ltv` is
    the mean value of those pairs. Both sides are pre-aggregated, so the pairs are never
    materialized and a deal joins as one row regardless of how many leads it has.
    """
    wins = summarize(
        opportunities.filter(WON), "opportunity_id", *keys, won_rows="count(*)"
    )
    lead_stats = summarize(
        get_linked_leads(leads),
        "opportunity_id",
        lead_rows="count(*)",
        sales="avg(predicted_sales)",
    )
    return project(
        wins.join(lead_stats, "opportunity_id", "left"),
        *wins.columns,
        pairs="won_rows * coalesce(lead_rows, 1)",
        ltv=deal_value.lifetime_value("sales"),
    )


def get_distinct_won_deals(
    opportunities: DataFrame,
    leads: DataFrame,
    deal_value: DealValue = DEFAULT_DEAL_VALUE,
) -> DataFrame:
    """Return one row per won deal id, close `month` and `channel_group`, with the deal's `ltv`."""
    deals_with_id = opportunities.filter("opportunity_id IS NOT NULL")
    return aggregate_win_values(
        deals_with_id, leads, deal_value, f"{CLOSE_MONTH} AS month", "channel_group"
    )


def compute_booked_spend(advertising: DataFrame, compensation: DataFrame) -> DataFrame:
    """Sum the three expense categories and total `spend` by month, counting staged rows once."""
    expenses = union_by_name(advertising, compensation).filter("month IS NOT NULL")
    sum_measures = build_sum_measures(
        "advertising", "outbound_sales_team", "inbound_sales_team"
    )
    spend_expr = f"CAST({' + '.join(sum_measures.values())} AS {MONEY_TOTAL_TYPE})"
    return summarize(expenses, "month", **sum_measures, spend=spend_expr)


def cac_ltv(
    opportunities: DataFrame,
    leads: DataFrame,
    spend: DataFrame,
    deal_value: DealValue = DEFAULT_DEAL_VALUE,
) -> DataFrame:
    """Compute wins, mean LTV and spend per win by close month and channel group.

    `wins` counts a win once per linked lead, multiplied by the number of duplicate rows for its
    month in the spend fact; duplicates with different totals produce separate rows. Every channel
    group carries the company-wide monthly spend, so that column must not be summed. Use
    `compute_deduplicated_cac_ltv` to count each deal and expense once.
    """
    win_stats = summarize(
        aggregate_win_values(
            opportunities, leads, deal_value, f"{CLOSE_MONTH} AS month", "channel_group"
        ),
        "month",
        "channel_group",
        pairs="sum(pairs)",
        avg_ltv_12m="sum(pairs * ltv) / sum(pairs)",
    )
    monthly_spend = summarize(
        spend,
        "month_date AS month",
        "total_spend AS total_spend_month",
        copies="count(*)",
    )
    return _with_cac(
        derive(
            win_stats.join(monthly_spend, "month", "left"),
            wins="pairs * coalesce(copies, 1)",
        )
    )


def compute_deduplicated_cac_ltv(
    deals: DataFrame, booked_spend: DataFrame
) -> DataFrame:
    """Compute the `cac_ltv` columns from `get_distinct_won_deals` and `compute_booked_spend`."""
    win_stats = summarize(
        deals, "month", "channel_group", wins="count(*)", avg_ltv_12m="avg(ltv)"
    )
    monthly_spend = project(booked_spend, "month", total_spend_month="spend")
    return _with_cac(win_stats.join(monthly_spend, "month", "left"))


def ltv_to_cac(cac_ltv_rows: DataFrame) -> DataFrame:
    """Compute the LTV-to-CAC ratio for each row of `cac_ltv`."""
    return project(
        cac_ltv_rows,
        "month",
        "channel_group",
        "total_spend_month",
        "avg_ltv_12m",
        "naive_cac",
        ltv_to_cac="try_divide(avg_ltv_12m, naive_cac)",
    )


def _with_cac(wins_and_spend: DataFrame) -> DataFrame:
    return project(
        wins_and_spend,
        "month",
        "channel_group",
        "wins",
        "avg_ltv_12m",
        "total_spend_month",
        naive_cac="double(total_spend_month) / wins",
    )
