"""Tests for unit economics. The January wins in SMALL_FIRM are worth 6,600.30, 6,600 and 6,000."""

from funnelworks.analytics import unit_economics
from tests.builders import deal, lead, lost, won
from tests.by_hand.days import APR, FEB, JAN, JUL, MAR, PERIODS
from tests.comparison import assert_same_rows
from tests.small_firm import SMALL_FIRM


def test_period_includes_spend_for_months_starting_within_it(run):
    assert_same_rows(
        run(
            unit_economics.report_period_economics, **SMALL_FIRM, report_periods=PERIODS
        ),
        [
            ("January", 6_000, 3, 2_000.0, 6_450.075, 3.2250375),
            ("nine days", None, 1, None, 6_600.0, None),
            ("reversed", None, 0, None, None, None),
            ("endless", None, 0, None, None, None),
        ],
    )


def test_trailing_payback_spans_three_calendar_months(run):
    revenue = 19_200.3 / 12
    assert_same_rows(
        run(unit_economics.cac_payback, **SMALL_FIRM),
        [
            (JAN, 3, 6_000, revenue, 6_000 / revenue, 6_000 / revenue),
            (FEB, 0, 3_500.5, 0.0, None, 9_500.5 / revenue),
            (MAR, 0, 0, 0.0, None, 9_500.5 / revenue),
            (APR, 0, 499.5, 0.0, None, None),
            (JUL, 1, None, 700.0, None, None),
        ],
    )


def test_channel_spend_nets_credits_and_assigns_untagged_lines_to_null_group(run):
    lines = [
        ("Jan-24", "facebook", "500"),
        ("Jan-24", "IG", "-100"),
        ("Jan-24", None, "50"),
        ("Feb-24", "Google", "n/a"),
        (None, "Google", "9"),
    ]
    spend = [
        {"month": month, "source_text": text, "amount": cost}
        for month, text, cost in lines
    ]
    assert_same_rows(
        run(unit_economics.channel_cac, **SMALL_FIRM, expenses_by_channel=spend),
        [
            (JAN, "PAID_SOCIAL", 400, 2, 6_600.15, 200.0, 33.00075),
            (JAN, None, 50, 1, 6_000.0, 50.0, 120.0),
            (FEB, "SEARCH", 0, 0, None, None, None),
            (JUL, "REFERRAL", None, 1, 8_400.0, None, None),
        ],
    )


def test_ad_spend_and_wins_without_source_are_attributed_to_inbound(run):
    rows = run(unit_economics.inbound_outbound_economics, **SMALL_FIRM)
    assert len(rows) == 10
    assert_same_rows(
        [row for row in rows if row.month in (JAN, JUL)],
        [
            (JAN, "inbound", 3_000, 3, 6_400.1, 1_000.0, 6.4001),
            (JAN, "outbound", 3_000, 0, None, None, None),
            (JUL, "inbound", 0, 1, 8_400.0, 0.0, None),
            (JUL, "outbound", 0, 0, None, None, None),
        ],
    )


def test_sales_velocity_counts_each_win_once_and_excludes_negative_cycles(run):
    march = {"created": "2024-03-31", "source": "Google"}
    deals = [won("A", "2024-04-10", **march), won("B", "2024-03-01", **march)]
    deals += [
        lost("C", None, **march),
        deal("D", **march),
        won("E", "2024-04-01", "2024-04-01"),
    ]
    leads = [lead("L1", sales="1000", link="A"), lead("L2", sales="3000", link="A")]
    assert_same_rows(
        run(
            unit_economics.sales_velocity,
            opportunities=[*deals, deal("undated")],
            leads=leads,
        ),
        [
            (JAN, "SEARCH", 4, 2 / 3, 6_600.0, 10.0, 1_760.0),
            (APR, None, 1, 1.0, 6_000.0, 0.0, None),
        ],
    )
