"""Tests for lead analytics, touch attribution, identity resolution and loss analysis."""

from datetime import timedelta

import pytest

from funnelworks.analytics import identity, leads, losses, touches
from tests.builders import deal, lead, lost, make_touch, won
from tests.by_hand.days import FEB, JAN, MAR, day
from tests.comparison import assert_same_rows


def test_duplicate_opportunity_rows_do_not_inflate_lead_counts(run):
    deals = [won("O1", None, demo_time="2024-02-01"), deal("O1", "Qualified")]
    reached = {"form": "2024-01-31", "connected_with_decision_maker": True}
    rows = [
        lead(f"L{n}", link=opp, **reached)
        for n, opp in enumerate(["O1", "O1", "gone", None])
    ]
    assert_same_rows(
        run(leads.lead_cohort_funnel, leads=[*rows, lead("L9")], opportunities=deals),
        [(JAN, "TRUE", 4, 2, 2, 2, 2, 0.5), (None, None, 1, 0, 0, 0, 0, 0.0)],
    )


def test_tags_are_normalized_and_deduplicated_per_lead(run):
    rows = [
        lead("L1", sales="100", link="O1", cuisine_types="['pizza', ' Pizza ', '']"),
        lead("L2", link="gone", cuisine_types="['PIZZA', 'sushi']"),
    ]
    rows = run(
        leads.conversion_by_lead_tag, leads=rows, opportunities=[won("O1", None)]
    )
    assert sorted(rows) == [
        ("cuisine_types", "PIZZA", 2, 2, 1, 0.5, 100.0),
        ("cuisine_types", "SUSHI", 1, 1, 0, 0.0, None),
    ]


def test_equal_sales_share_a_decile(run):
    rows = [
        lead(f"L{n}", sales=sales)
        for n, sales in enumerate(["-100", "0", "0", "0", None])
    ]
    rows.append(lead("best", sales="1000", link="O1"))
    assert sorted(
        run(leads.lead_value_deciles, leads=rows, opportunities=[won("O1", None)])
    ) == [
        (1, 1, -100.0, -100.0, 5_940.0, 0, 0),
        (3, 3, 0.0, 0.0, 6_000.0, 0, 0),
        (9, 1, 1_000.0, 1_000.0, 6_600.0, 1, 1),
    ]


def test_speed_to_lead_uses_calendar_days_to_first_contact(run):
    call_dates = [
        "2024-01-09 23:59:00",
        "2024-01-11",
        "2024-01-12",
        "2024-01-17 23:00:00",
        "2024-01-18",
        "TBD",
    ]
    rows = [
        lead("L", "2024-01-10", first_sales_call_date=call_date)
        for call_date in call_dates
    ]
    texted = {
        "first_text_sent_date": "2024-01-10",
        "first_meeting_booked_date": "2024-02-01",
    }
    rows.append(
        {**rows[4], **texted, "sales_text_count": 3, "converted_opportunity_id": "O1"}
    )
    assert sorted(
        row[1:] for row in run(leads.speed_to_lead, leads=[*rows, lead("no form")])
    ) == [
        ("before_form", 1, 0, 0, 0.0, 0.0),
        ("later", 1, 0, 0, 0.0, 0.0),
        ("never", 1, 0, 0, 0.0, 0.0),
        ("next_day", 1, 0, 0, 0.0, 0.0),
        ("same_day", 1, 1, 1, 1.0, 3.0),
        ("within_week", 2, 0, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(("count", "flag"), [(0, "drop"), (3, "normal"), (4, "spike")])
def test_anomaly_baseline_is_same_weekday_median_over_eight_weeks(run, count, flag):
    first_monday = day("08-05")
    lead_rows = [
        lead(f"L{n}", str(first_monday + timedelta(weeks=week)))
        for week, volume in enumerate([1, 1, 1, 1, 2, 2, 2, 9, count, 50])
        for n in range(volume)
    ]
    rows = sorted(run(leads.lead_volume_anomalies, leads=lead_rows))
    assert len(rows) == 57
    assert rows[-2:] == [
        (day("09-29"), 0, None, None),
        (day("09-30"), count, 1.5, flag),
    ]


def test_lead_is_stale_when_inactive_at_least_30_days_or_undated(run):
    rows = [
        lead(
            "L1",
            "2024-09-29",
            "100",
            status="New",
            last_sales_activity_date="2024-08-31 23:00:00",
        ),
        lead("L2", status="New", last_sales_activity_date="2024-09-01"),
        lead("L0", sales="100", status=" new"),
        lead("L3", "2024-08-01", status="Working"),
        lead("L4", link="O1", status="New"),
        lead("L5", status="Disqualified"),
    ]
    assert sorted(run(leads.stale_lead_call_list, leads=rows)) == [
        ("NEW", 1, "L0", None, 6_060.0),
        ("NEW", 2, "L1", 30, 6_060.0),
        ("WORKING", 1, "L3", 60, 6_000.0),
    ]


def test_attribution_includes_touches_through_win_date_and_breaks_ties_by_id(run):
    touch_rows = [
        make_touch(2, "L1", "2024-01-05", "Google"),
        make_touch(1, "L2", "2024-01-05", "Facebook"),
        *[make_touch(3, "L1", "2024-01-20 23:00", "Google")] * 2,
        make_touch(4, "L1", "2024-01-21", "Referral"),
        make_touch(5, "L1", "2024-01-01"),
    ]
    rows = run(
        touches.touch_attribution,
        lead_touches=touch_rows,
        leads=[lead("L1", link="O1"), lead("L2", link="O1")],
        opportunities=[
            won("O1", "2024-01-20"),
            won("O1", "2024-03-01"),
            won("O2", "2024-02-01"),
        ],
    )
    assert_same_rows(
        rows,
        [
            (JAN, "PAID_SOCIAL", 1, 0, 1 / 3),
            (JAN, "SEARCH", 0, 1, 2 / 3),
            (FEB, "UNATTRIBUTED", 1, 1, 1.0),
        ],
    )


def test_channel_on_every_conversion_path_has_full_removal_effect(run):
    steps = [
        ("L1", "Google"),
        ("L1", "Facebook"),
        ("L2", "Google"),
        ("L3", "IG"),
        (None, "Media"),
    ]
    rows = run(
        touches.removal_effect_attribution,
        lead_touches=[
            make_touch(n, lead_id, "2024-01-01", text)
            for n, (lead_id, text) in enumerate(steps)
        ],
        leads=[lead("L1", link="O1"), lead("L1"), lead("L3", link="O2")],
    )
    assert_same_rows(rows, [("SEARCH", 2, 0.5, 2 / 3), ("PAID_SOCIAL", 2, 1.0, 4 / 3)])


def test_reps_with_equal_wins_share_a_rank(run):
    activities = [
        (1, "L1", "call"),
        (1, "L2", " Meeting "),
        (2, "L1", "email"),
        (3, None, "CALL"),
    ]
    touch_rows = [
        make_touch(n, lead_id, "2024-01-31 23:59", touch_type=touch_type, rep_id=rep_id)
        for n, (rep_id, lead_id, touch_type) in enumerate(
            [*activities, (None, "L1", "call")]
        )
    ]
    rows = run(
        touches.rep_productivity,
        lead_touches=[*touch_rows, touch_rows[0]],
        leads=[lead("L1", link="O1")],
        opportunities=[won("O1", None)],
    )
    assert sorted(rows) == [
        (1, JAN, 2, 1, 1, 2, 1, 0.5, 1),
        (2, JAN, 1, 0, 0, 1, 1, 1.0, 1),
        (3, JAN, 1, 1, 0, 0, 0, None, 3),
    ]


def test_identity_groups_are_transitive_and_ids_are_scoped_by_entity_type(run):
    rows = run(
        identity.customer_identity_groups,
        leads=[
            lead("L1", link="O1"),
            lead("L1", link="O2"),
            lead("O1"),
            lead(None, link="O9"),
        ],
        opportunities=[deal("O2", account_id="A1"), deal("O3", account_id="A1")],
    )
    connected = [
        ("lead", "L1"),
        ("account", "A1"),
        *(("opportunity", f"O{n}") for n in (1, 2, 3)),
    ]
    singletons = [
        ("lead", "O1", "lead:O1", 1),
        ("opportunity", "O9", "opportunity:O9", 1),
    ]
    assert_same_rows(
        rows, [*((*node, "account:A1", 5) for node in connected), *singletons]
    )


def test_loss_terms_require_at_least_four_letters_and_count_once_per_note(run):
    notes = [
        ("Price", "Too PRICEY, far too pricey!"),
        ("Price", "zero café pricey"),
        ("Bad Fit", "Café"),
    ]
    deals = [
        lost("O", None, reason, closed_lost_notes_c=note) for reason, note in notes
    ]
    deals.append(deal("open", closed_lost_notes_c="pricey"))
    assert_same_rows(
        run(losses.loss_note_terms, opportunities=deals),
        [
            ("PRICE", "pricey", 1, 2, 1.0),
            ("PRICE", "café", 2, 1, 0.5),
            ("PRICE", "zero", 3, 1, 1.0),
            ("BAD_FIT", "café", 1, 1, 0.5),
        ],
    )


def test_win_back_requires_strictly_earlier_loss_on_same_account(run):
    history = [
        ("01-01", "Price"),
        ("02-01", "Price"),
        ("02-01", "Bad Fit"),
        ("03-01", "POS"),
    ]
    deals = [
        lost("O", f"2024-{closed}", reason, account_id="A")
        for closed, reason in history
    ]
    deals += [lost("O", "2024-03-01", account_id="B"), lost("O", "2024-01-01")]
    deals += [
        won("W", "2024-03-01", account_id=account) for account in ("A", "B", None)
    ]
    rows = run(losses.account_win_backs, opportunities=deals)
    assert rows == [("A", "W", MAR, 3, FEB, "BAD_FIT", 29)]
