"""Synthetic data for a firm with eight deals, small enough to verify every report by hand."""

from tests.builders import deal

_DEALS = [
    # id, stage, lost reason, source, created date, demo set date, demo date, close date
    (
        "O1",
        "Closed Won",
        None,
        "Facebook",
        "24-01-03",
        "24-01-05",
        "24-01-08",
        "24-01-20",
    ),
    (
        "O2",
        " closed won ",
        None,
        "Digital Media",
        "23-12-20",
        "23-12-21",
        "23-12-28",
        "24-01-10",
    ),
    (
        "O3",
        "Closed Lost",
        "No Demo Held",
        "Cold Call",
        "24-01-10",
        "24-01-10",
        "24-01-15",
        "24-02-01",
    ),
    (
        "O4",
        "Closed Lost - Nurture",
        "Price",
        "Google",
        "24-02-02",
        None,
        "24-02-06",
        "24-02-20",
    ),
    (
        "O5",
        "Closed Lost",
        "Price too high",
        "Google",
        "24-02-12",
        "24-02-11",
        None,
        "24-06-30",
    ),
    ("O6", "Closed Won", None, None, "24-01-15", None, None, "24-01-31"),
    ("O7", "Closed Lost", None, "Instagram", "24-03-01", None, None, "24-03-05"),
    (
        "O8",
        "Closed Won",
        None,
        "Referral",
        "24-06-29",
        "24-06-30",
        "24-07-01",
        "24-07-02",
    ),
]

_LEADS = [
    ("L1", "0024-01-01", "1000,50", "O1"),
    ("L2", "0023-12-15", "2000", "O2"),
    ("L3", "0023-12-31", "n/a", "O2"),
    ("L4", "0024-06-30", "4000", "O8"),
    ("L5", None, None, "O3"),
    ("L6", "0024-07-01", "300,25", None),
]
_LEAD_COLUMNS = (
    "lead_id",
    "form_submission_date",
    "predicted_sales",
    "converted_opportunity_id",
)


def _format_dollars(amount: str) -> str:
    return f"US$ {amount}".replace(" ", "\N{NO-BREAK SPACE}")


def _make_compensation_row(month: str, outbound: str, inbound: str | None) -> dict:
    return {
        "month": month,
        "outbound_sales_team": _format_dollars(outbound),
        "inbound_sales_team": inbound and _format_dollars(inbound),
    }


# The first deal and the first lead appear twice to simulate duplicates in the export.
SMALL_FIRM = {
    "opportunities": [
        deal(
            deal_id,
            stage,
            f"20{created} 09:00:00",
            source,
            lost_reason_c=reason,
            demo_set_date=demo_set and f"00{demo_set}",
            demo_time=demo_date and f"20{demo_date} 15:00:00",
            close_date=f"00{closed}",
        )
        for deal_id, stage, reason, source, created, demo_set, demo_date, closed in [
            _DEALS[0],
            *_DEALS,
        ]
    ],
    "leads": [
        dict(zip(_LEAD_COLUMNS, lead, strict=True)) for lead in [_LEADS[0], *_LEADS]
    ],
    "expenses_advertising": [
        {"month": "Jan-24", "advertising": _format_dollars("1 000,00")},
        {"month": "Feb-24", "advertising": _format_dollars("2 000,50")},
        {"month": "Mar-24", "advertising": "US$1,234.56"},
    ],
    "expenses_salary_and_commissions": [
        _make_compensation_row("Jan-24", "3 000,00", "2 000,00"),
        _make_compensation_row("Feb-24", "1 500,00", None),
        _make_compensation_row("Apr-24", "400,00", "99,50"),
    ],
}
