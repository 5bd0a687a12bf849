"""Tests for opportunity stage history and transitions."""

from funnelworks.analytics import stages
from funnelworks.analytics.waterfall import open_deal_waterfall
from tests.builders import make_change, deal
from tests.by_hand.days import day, midnight
from tests.comparison import assert_same_rows

STAGE_TRANSITIONS = [
    ("O1", "10-01", "Qualified"),
    ("O1", "10-02", "Demo Set"),
    ("O1", "10-03", "Qualified"),
    ("O1", "10-06", "Demo Set"),
    ("O1", "10-07", "Closed Won"),
    ("O2", "10-01", "Qualified"),
    ("O2", "10-01 12:00", "Closed Lost"),
    ("O3", "10-01", "Qualified"),
    ("O4", "10-01", "On Hold"),
]


def feed(events):
    """Build a change feed with sequential ids, in reverse order. A stage of None marks a delete."""
    return [
        make_change(n, f"2024-{ts}", deal(opp, stage))
        for n, (opp, ts, stage) in enumerate(events)
    ][::-1]


def test_stage_history_handles_name_variants_ties_duplicates_and_deletes(run):
    days = ["10-01", "10-02", "10-03", "10-03", "10-05", "10-06"]
    stage_names = [
        "Qualified",
        " qualified",
        "Demo Set",
        "Closed Won",
        None,
        "Closed Won",
    ]
    changes = feed(("O1", *event) for event in zip(days, stage_names, strict=True))
    rows = run(stages.opportunity_stage_history, opportunity_changes=changes * 2)
    assert sorted(row[1:] for row in rows) == [
        (1, "QUALIFIED", midnight("10-01"), midnight("10-03"), 2, "stage_change"),
        (2, "DEMO SET", midnight("10-03"), midnight("10-03"), 1, "stage_change"),
        (3, "CLOSED WON", midnight("10-03"), midnight("10-05"), 1, "deletion"),
        (4, "CLOSED WON", midnight("10-06"), None, 1, None),
    ]


def test_transitions_count_stage_changes_and_distinct_deals(run):
    assert_same_rows(
        run(stages.stage_transitions, opportunity_changes=feed(STAGE_TRANSITIONS)),
        [
            ("QUALIFIED", "DEMO SET", 2, 1, 2 / 3, 2.0),
            ("QUALIFIED", "CLOSED LOST", 1, 1, 1 / 3, 0.5),
            ("DEMO SET", "QUALIFIED", 1, 1, 0.5, 1.0),
            ("DEMO SET", "CLOSED WON", 1, 1, 0.5, 1.0),
        ],
    )


def test_win_probability_handles_cycles_and_stages_without_outgoing_transitions(run):
    assert_same_rows(
        run(stages.stage_win_probability, opportunity_changes=feed(STAGE_TRANSITIONS)),
        [
            ("QUALIFIED", 0.5, 1, 0.5),
            ("DEMO SET", 0.75, 0, 0.0),
            ("ON HOLD", 0.0, 1, 0.0),
        ],
    )


def test_deal_without_stage_change_since_extract_is_stalled(run):
    extract = [
        deal(name, "Qualified")
        for name in ("untouched", "saved again", "closed", "deleted")
    ]
    recent_events = [
        ("saved again", "12-30", "Qualified"),
        ("fresh", "12-29", "Qualified"),
    ]
    rows = run(
        stages.stalled_opportunities,
        opportunities=[*extract, deal("closed", "Closed Won")],
        opportunity_changes=feed(
            [*STAGE_TRANSITIONS, *recent_events, ("deleted", "11-01", None)]
        ),
    )
    assert_same_rows(
        rows,
        [
            ("QUALIFIED", "O3", midnight("10-01"), 91, False, 2.6),
            ("QUALIFIED", "untouched", midnight("09-30"), 92, True, 2.6),
            ("QUALIFIED", "saved again", midnight("09-30"), 92, True, 2.6),
        ],
    )


def test_waterfall_compares_only_week_start_and_end_snapshots(run):
    extract = [
        deal(name, "New") for name in ("stays", "moves", "wins", "loses", "goes", None)
    ]
    events = [
        ("stays", "10-01", "On Hold"),
        ("stays", "10-02", " new "),
        ("moves", "10-06 23:59:59", "Demo Set"),
        ("moves", "10-07", "Closed Lost - Nurture"),
        ("wins", "09-01", "Closed Won"),
        ("loses", "10-03", "Closed Lost"),
        ("goes", "10-03", None),
        ("reopened", "10-03", "New"),
        ("fresh", "10-03", "New"),
        ("fleeting", "10-03", "New"),
        ("fleeting", "10-03", None),
    ]
    rows = run(
        open_deal_waterfall,
        opportunities=[*extract, deal("reopened", "Closed Lost"), deal("blank")],
        opportunity_changes=feed(events),
    )
    assert len(rows) == 2 * 14 + 2
    assert_same_rows(
        [row for row in rows if row.week_start < day("10-14")],
        [
            (day("09-30"), "NEW", 5, 1, 1, 1, 1, 1, 1, 3),
            (day("09-30"), "DEMO SET", 0, 0, 1, 0, 0, 0, 0, 1),
            (day("09-30"), None, 1, 0, 0, 0, 0, 0, 0, 1),
            (day("10-07"), "NEW", 3, 0, 0, 0, 0, 0, 0, 3),
            (day("10-07"), "DEMO SET", 1, 0, 0, 0, 0, 1, 0, 0),
            (day("10-07"), None, 1, 0, 0, 0, 0, 0, 0, 1),
        ],
    )
