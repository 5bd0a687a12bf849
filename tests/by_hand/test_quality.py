"""Tests for data quality audits of the raw extracts, their grain and their mappings."""

from funnelworks.quality import checks, grain, mappings, profiles
from tests.builders import deal, lead, lost, rule, won
from tests.by_hand.days import FEB, JAN, JUN, MAR, midnight
from tests.comparison import assert_same_rows


def test_profile_counts_nulls_blanks_and_code_points(run):
    leads = [lead("L", status=text) for text in ("", "  ", "nan", "🙂é ", "\t")]
    rows = run(
        profiles.read_raw_extracts, leads=[*leads, lead("L", sales_call_count=1)]
    )
    assert len(rows) == 37
    assert ("leads", "status", 6, 1, 2, 3) in rows
    assert ("leads", "sales_call_count", 6, 5, 0, None) in rows
    assert ("opportunities", "stage_name", 0, 0, 0, None) in rows


def test_silent_default_audit_breaks_ties_lexicographically_and_ignores_valid_blanks(
    run,
):
    sales = ["1,5", None, "n/a", "n/a", "", ""]
    cuisines = ["nan", "[]", "['a']", "['joe's']", None, "['cut"]
    leads = [
        lead("L", sales=a, cuisine_types=b)
        for a, b in zip(sales, cuisines, strict=True)
    ]
    rows = run(profiles.silent_default_audit, leads=leads)
    assert len(rows) == 8
    assert ("leads", "predicted_sales", 6, 1, 4, "", 2) in rows
    assert ("leads", "cuisine_types", 6, 1, 2, "['cut", 1) in rows
    assert ("leads", "location_count", 6, 6, 0, None, 0) in rows


def test_guard_rails_count_scheduled_demo_as_set_and_no_show_as_not_held(run):
    demo_fields = {
        "created": "2024-01-05",
        "source": "Google",
        "demo_time": "2024-01-09",
        "demo_held": True,
    }
    deals = [
        deal("unbooked", **demo_fields),
        deal(
            "no-show",
            **demo_fields,
            demo_set_date="2024-01-06",
            lost_reason_c="No Demo Held"
        ),
        deal("no flag", created="2024-01-31", source="Google"),
        deal("blank", demo_held=False),
    ]
    assert_same_rows(
        run(checks.demo_guard_rail_effect, opportunities=deals),
        [(JAN, "SEARCH", 2, 1, 1, 2, True, 1), (None, None, 0, 0, 0, 0, False, 0)],
    )


def test_id_conflicts_flag_case_and_null_differences_but_not_equivalent_values(run):
    leads = [lead("L1", status="New"), lead("L1", status="new", location_count="1")]
    leads += [
        lead("L2", "0024-01-01"),
        lead("L2", "2024-01-01"),
        lead(None),
        lead(None, sales="1"),
    ]
    assert_same_rows(
        run(
            grain.repeated_id_conflicts,
            leads=leads,
            opportunities=[deal("O1"), deal("O1", "")],
        ),
        [
            ("lead", "L1", 2, "location_count,status"),
            ("opportunity", "O1", 2, "stage_name"),
        ],
    )


def test_lead_deduplication_keeps_entire_latest_row_and_sorts_nulls_last(run):
    march = {"last_sales_activity_date": "2024-03-01"}
    leads = [
        lead("L1", sales="900", status="Working", **march),
        lead("L1", link="O1", **march),
    ]
    assert run(
        grain.latest_lead_per_id, leads=[*leads, lead("L1", link="O9"), lead(None)]
    ) == [("L1", midnight("03-01"), "O1", None, None, 0.0, 1, 3)]


def test_link_integrity_reports_first_matching_issue(run):
    deals = [won("alone", None), won("shared", None), deal("fine"), deal("unlinked")]
    links = [
        ("L1", "shared"),
        (None, "shared"),
        ("L2", "fine"),
        ("L3", "gone"),
        ("L4", "gone"),
    ]
    leads = [lead(lead_id, link=link) for lead_id, link in links]
    assert_same_rows(
        run(grain.lead_link_integrity, leads=leads, opportunities=deals),
        [
            ("alone", "win_without_lead", 1, 1, 0, 0),
            ("shared", "several_lead_rows", 1, 1, 2, 1),
            ("gone", "missing_opportunity", 0, 0, 2, 2),
        ],
    )


def test_spend_coverage_reports_gaps_duplicates_and_wins_outside_expense_range(run):
    lines = [("Jan-24", "10"), ("Jan-24", "20"), ("Mar-24", "n/a"), (None, "5")]
    rows = run(
        grain.spend_month_coverage,
        expenses_advertising=[
            {"month": month, "advertising": amount} for month, amount in lines
        ],
        expenses_salary_and_commissions=[
            {"month": "Jan-24", "outbound_sales_team": "100"}
        ],
        opportunities=[won("O1", "2024-06-30")],
    )
    assert sorted(rows) == [
        (JAN, 2, 1, 1, 130, 230, 0),
        (FEB, 0, 0, 0, None, None, 0),
        (MAR, 1, 0, 1, 0, 0, 0),
        (JUN, 0, 0, 0, None, None, 1),
    ]


def test_keyword_review_flags_substring_ambiguous_and_unmapped_values(run):
    sources = ["Campaign", "campaign ", "IG ad", "Google referral", "", None]
    deals = [deal("O", source=text) for text in sources] + [
        lost("O", None, "Postponed")
    ]
    assert_same_rows(
        run(mappings.keyword_match_review, opportunities=deals),
        [
            ("channel", "CAMPAIGN", "PAID_SOCIAL", "inside_word", 1, 2),
            ("channel", "GOOGLE REFERRAL", "SEARCH", "ambiguous", 2, 1),
            ("channel", "", "OTHER", "unmapped", 0, 1),
            ("reason", "POSTPONED", "POS_INTEGRATION", "inside_word", 1, 1),
        ],
    )


def test_rule_impact_breaks_ties_by_id_and_treats_wildcards_as_literals(run):
    rules = [
        rule(2, "channel", 1, "gram", "PHOTOS"),
        rule(1, "channel", 1, " insta", "SOCIAL"),
        rule(3, "reason", 0, "%", "ANY"),
    ]
    deals = [
        won("O1", None, source="Instagram"),
        lost("O2", None, "Price", source="Telegram"),
        deal("O3", source="Google"),
    ]
    assert_same_rows(
        run(mappings.rule_change_impact, opportunities=deals, keyword_rules=rules),
        [
            ("channel", "OTHER", "SOCIAL", 1, 1, 1, 0),
            ("channel", "OTHER", "PHOTOS", 1, 1, 0, 1),
            ("channel", "SEARCH", "OTHER", 1, 1, 0, 0),
            ("reason", "PRICE", "OTHER", 1, 1, 0, 1),
        ],
    )
