"""Test marts built from the small-firm dataset against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from funnelworks import DealValue, Model, Period
from funnelworks.analytics import losses, unit_economics
from funnelworks.operators import periods
from funnelworks.plans import tables, views
from funnelworks.quality import checks
from tests.builders import deal, write_source
from tests.comparison import assert_same_rows

JANUARY, JULY = date(2024, 1, 1), date(2024, 7, 1)
FUTURE_PERIOD = Period(date(2030, 1, 1), date(2030, 12, 31))


@pytest.fixture(scope="module")
def model(spark, small_firm):
    return Model(spark, small_firm)


def test_monthly_funnel_is_sorted_by_month(spark, model):
    assert views.funnel_monthly(spark, model).collect() == [
        (date(2023, 12, 1), "PAID_SOCIAL", 1, 1, 1, 1, 0),
        (JANUARY, "OUTBOUND", 1, 1, 0, 0, 1),
        (JANUARY, "PAID_SOCIAL", 1, 1, 1, 1, 0),
        (JANUARY, None, 1, 0, 0, 1, 0),
        (date(2024, 2, 1), "SEARCH", 2, 2, 1, 0, 2),
        (date(2024, 3, 1), "OTHER", 1, 0, 0, 0, 1),
        (date(2024, 6, 1), "REFERRAL", 1, 1, 1, 1, 0),
    ]


def test_daily_funnel_is_sorted_by_start_day(spark, model):
    days = [f"{row.dt:%m-%d}" for row in tables.funnel_daily(spark, model).collect()]
    assert days == [
        "12-21",
        "01-05",
        "01-10",
        "01-15",
        "02-02",
        "02-11",
        "03-01",
        "06-30",
    ]


def test_spend_keeps_unmatched_months_and_defaults_invalid_amounts_to_zero(model):
    totals = {
        row.month_date.month: str(row.total_spend)
        for row in model["fact_spend"].collect()
    }
    assert totals == {1: "6000.00", 2: "3500.50", 3: "0.00", 4: "499.50"}


def test_period_funnel(spark, model):
    assert views.period_funnel(spark, model).collect() == [(2, 7, 5, 3, 3, 4, 1.0)]


def test_wins_by_source(spark, model):
    assert_same_rows(
        views.period_wins_by_source(spark, model).collect(),
        [
            ("PAID_SOCIAL", "DIGITAL MEDIA", 1),
            ("PAID_SOCIAL", "FACEBOOK", 1),
            (None, None, 1),
        ],
    )


def test_losses_fan_out_on_reason_join_unless_deduplicated(spark, model):
    published_rows = views.period_loss_reasons(spark, model).collect()
    assert published_rows == [
        ("PRICE", "PRICE", 4),
        (None, "OTHER", 1),
        ("NO_SHOW", "NO_SHOW", 1),
    ]
    report = periods.period_loss_reasons(
        model["fact_opportunity"], model["dim_reason"], True
    )
    assert report.over().first() == ("PRICE", "PRICE", 2)
    assert_same_rows(
        losses.loss_reasons_counted_once(spark, model).collect(),
        [("PRICE", 2, 0.5), ("NO_SHOW", 1, 0.25), ("OTHER", 1, 0.25)],
    )


def test_spend_per_win(spark, model):
    assert views.period_spend_cac(spark, model).collect() == [
        (Decimal(10_000), 3, 10_000 / 3)
    ]


def test_empty_period_has_zero_counts_and_null_sums(spark, model):
    assert views.period_funnel(spark, model, FUTURE_PERIOD).collect() == [
        (0, 0, *[None] * 5)
    ]
    assert views.period_spend_cac(spark, model, FUTURE_PERIOD).collect() == [
        (None, 0, None)
    ]


def test_wins_fan_out_on_lead_join_unless_deduplicated(spark, model):
    unaffected_rows = [
        (JANUARY, None, 1, 6000.0, Decimal("6000.00"), 6000.0),
        (JULY, "REFERRAL", 1, 8400.0, None, None),
    ]
    assert_same_rows(
        model["cac_ltv"].collect(),
        [
            (JANUARY, "PAID_SOCIAL", 3, 6600.1, Decimal("6000.00"), 2000.0),
            *unaffected_rows,
        ],
    )
    assert_same_rows(
        unit_economics.cac_ltv_counted_once(spark, model).collect(),
        [
            (JANUARY, "PAID_SOCIAL", 2, 6600.15, Decimal("6000.00"), 3000.0),
            *unaffected_rows,
        ],
    )


def test_ltv_to_cac_ratio(spark, model):
    ratios_df = unit_economics.ltv_to_cac(spark, model).select(
        "channel_group", "ltv_to_cac"
    )
    assert_same_rows(
        ratios_df.collect(), [("PAID_SOCIAL", 3.30005), (None, 1.0), ("REFERRAL", None)]
    )


def test_deal_value_uses_custom_pricing(spark, model):
    pricing = DealValue(fee=100, take_rate=0.1, months=24)
    deals_df = unit_economics.won_deal_value(spark, model, pricing)
    assert deals_df.filter("lead_id = 'L4'").collect() == [
        ("O8", "L4", JULY, "REFERRAL", 500, 12_000)
    ]


def test_qa_report(spark, model):
    assert dict(checks.qa_report(spark, model).collect()) == {
        "held_exceeds_set": 0,
        "rows_time_but_no_demo": 1,
        "opp_start_lt_created": 1,
    }
    assert spark.table("qa_held_exceeds_set").isEmpty()


def test_custom_keyword_rules_apply_to_dimension_and_marts(spark, small_firm):
    model = Model(spark, small_firm, channel_rules=[("GRAM", "PHOTOS")])
    assert dict(model["dim_channel"].collect())["INSTAGRAM"] == "PHOTOS"
    groups = {row.channel_group for row in model["funnel_daily"].collect()}
    assert groups == {"PHOTOS", "OTHER", None}


def test_staging_deduplicates_across_date_formats_but_not_stage_casing(spark, tmp_path):
    rows = [
        deal("respelled", "Closed Won", close_date="0024-01-20"),
        deal("respelled", "Closed Won", close_date="2024-01-20"),
        deal("recased", "Closed Won"),
        deal("recased", "CLOSED WON"),
    ]
    fact_df = Model(spark, write_source(tmp_path, opportunities=rows))[
        "fact_opportunity"
    ]
    assert dict(fact_df.groupBy("opportunity_id").count().collect()) == {
        "respelled": 1,
        "recased": 2,
    }
