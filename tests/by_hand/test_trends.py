"""Tests for funnel trends and period-over-period comparisons."""

import math
from datetime import date

from funnelworks import Period
from funnelworks.analytics import comparisons, trends
from funnelworks.plans.maintenance import funnel_restatement
from tests.builders import make_change, deal, lead, lost, won
from tests.by_hand.days import JAN, JUL, PERIODS, day
from tests.comparison import assert_same_rows
from tests.small_firm import SMALL_FIRM


def test_overlapping_periods_have_inclusive_bounds_and_invalid_periods_are_empty(run):
    assert_same_rows(
        run(trends.report_period_funnels, **SMALL_FIRM, report_periods=PERIODS),
        [
            ("January", 1, 3, 2, 1, 2, 1, 2.0),
            ("nine days", 0, 2, 2, 1, 1, 1, 1.0),
            ("reversed", 0, 0, *[None] * 5),
            ("endless", 0, 0, *[None] * 5),
        ],
    )


def test_rollup_starts_weeks_on_monday_and_distinguishes_totals_from_null_group(run):
    common_fields = {"source": "Google", "account_id": "A"}
    deals = [
        deal("Sunday", created="2023-12-31", **common_fields),
        won("Monday", None, "2024-01-01", demo_time="2024-01-02", **common_fields),
        deal("undated"),
    ]
    rows = run(trends.funnel_rollup, opportunities=deals)
    weeks = {row.period_start for row in rows if row.grain == "week"}
    assert len(rows) == 27 and weeks == {date(2023, 12, 25), JAN, None}
    assert_same_rows(
        [row[1:] for row in rows if row.grain == "all"],
        [
            (None, True, None, 3, 1, 1, 1, 0, 1, 1.0),
            (None, False, "SEARCH", 2, 1, 1, 1, 0, 1, 1.0),
            (None, False, None, 1, 0, 0, 0, 0, 0, None),
        ],
    )


def test_day_moves_from_current_to_prior_rolling_window_after_28_days(run):
    demo = {"demo_time": "2024-02-01"}
    deals = [
        won("A", None, "2024-01-01", **demo),
        deal("B", created="2024-01-28", **demo),
    ]
    rows = run(
        trends.rolling_win_rate, opportunities=[*deals, deal("C", None, "2024-01-29")]
    )
    assert sorted(rows) == [
        (JAN, None, 1, 1, 1, 1.0, None),
        (day("01-28"), None, 2, 2, 1, 0.5, None),
        (day("01-29"), None, 2, 1, 0, 0.0, 1.0),
    ]


def test_cohort_maturity_uses_calendar_months_up_to_extract_date(run):
    july = {"created": "2024-07-31"}
    deals = [won("early", "2024-06-01", **july), won("late", "2024-09-01", **july)]
    deals += [lost("lost", "2024-08-01", **july), won("undated", None, **july)]
    rows = run(
        trends.win_cohort_maturity,
        opportunities=[*deals, deal("new", None, "2024-10-01")],
    )
    assert sorted(rows) == [
        (JUL, 0, 4, 1, 0, 0.25),
        (JUL, 1, 4, 1, 1, 0.25),
        (JUL, 2, 4, 2, 1, 0.5),
    ]


def test_deal_is_open_until_close_date_and_aged_after_90_days(run):
    deals = [
        deal("overdue", "Qualified", "2023-10-03", close_date="2023-12-01"),
        won("quick", "2024-01-03", "2024-01-01"),
        won("undated", None, "2024-01-01"),
    ]
    rows = run(
        trends.open_opportunities_daily, Period(JAN, day("01-03")), opportunities=deals
    )
    assert sorted(rows) == [
        (JAN, None, 2, 45.0, 0),
        (day("01-02"), None, 2, 46.0, 1),
        (day("01-03"), None, 1, 92.0, 1),
    ]


def test_cycle_percentiles_interpolate_and_include_zero_but_not_negative_durations(run):
    close_dates = [
        "2024-01-01",
        "2024-01-11",
        "2024-01-11",
        "2024-01-31",
        "2023-12-31",
        None,
    ]
    deals = [won(f"O{n}", closed, "2024-01-01") for n, closed in enumerate(close_dates)]
    assert_same_rows(
        run(trends.sales_cycle_percentiles, opportunities=deals),
        [(None, "won", 4, 12.5, 10.0, 24.0, 30)],
    )


def test_time_to_close_curves_right_censor_open_deals(run):
    deals = [
        won("after 5 days", "2024-09-06", "2024-09-01"),
        deal("open for 10 days", created="2024-09-20"),
        lost("after 20 days", "2024-09-21", created="2024-09-01"),
        won("after the extract", "2024-10-05", "2024-09-01"),
    ]
    assert_same_rows(
        run(trends.time_to_close_curves, opportunities=deals),
        [(None, 5, 4, 1, 0, 0.25, 0.0, 0.75), (None, 20, 2, 0, 1, 0.25, 0.375, 0.375)],
    )


def test_wins_bridge_uses_overall_win_rate_for_new_groups(run):
    def make_deals(source, created, count, wins):
        return [
            deal(f"O{n}", "Closed Won" if n < wins else None, created, source)
            for n in range(count)
        ]

    before = make_deals("Google", "2023-12-31", 2, 1) + make_deals(
        "Facebook", "2023-07-01", 2, 0
    )
    after = make_deals("Google", "2024-01-01", 6, 2) + make_deals(
        None, "2024-06-30", 2, 1
    )
    assert_same_rows(
        run(comparisons.period_wins_bridge, opportunities=before + after),
        [
            ("SEARCH", 2, 6, 1, 2, 1.0, 1.0, -1.0),
            ("PAID_SOCIAL", 2, 0, 0, 0, 0.0, 0.0, 0.0),
            (None, 0, 2, 0, 1, 0.0, 0.5, 0.5),
        ],
    )


def test_drift_detects_item_and_list_length_changes_but_ignores_case_and_whitespace(
    run,
):
    def make_leads(form, cuisine, tool, apps):
        lists = {
            "cuisine_types": cuisine,
            "online_ordering_used": tool,
            "marketplaces_used": apps,
        }
        return [
            lead(f"L{n}", form, **{k: str(items) for k, items in lists.items()})
            for n in range(10)
        ]

    before = make_leads("2023-12-31", ["pizza"], ["Site"], ["app"] * 5)
    after = make_leads("2024-01-01", ["sushi"], ["site "], ["app"] * 60)
    rows = run(comparisons.lead_mix_drift, leads=[*before, *after, lead("undated")])
    major_drift = (10, 10, 2 * 10 / 11 * math.log(21), "major")
    assert len(rows) == 10
    assert_same_rows(
        [row for row in rows if row.stability_index],
        [("cuisine_types", *major_drift), ("marketplaces_used_length", *major_drift)],
    )


def test_restatement_omits_changes_that_cancel_out(run):
    january = {"created": "2024-01-05", "source": "Google"}
    changes = [
        won("O1", None, **january),
        deal("O2"),
        deal("O3", "New", **january),
        deal("O4", "New"),
    ]
    rows = run(
        funnel_restatement,
        opportunities=[deal("O1", **january), deal("O2", **january)],
        opportunity_changes=[
            make_change(n, "2024-10-01", row) for n, row in enumerate(changes)
        ],
    )
    assert_same_rows(
        rows,
        [(JAN, "SEARCH", "closed_won", 0, 1, 1), (None, None, "opp_created", 0, 1, 1)],
    )
