"""Synthetic raw tables covering the edge cases their schemas allow.

All values are invented for the tests, and many are deliberately malformed. The data includes
duplicate, null and empty IDs, one hot key per ID type with a third of the rows, tied timestamps,
times in daylight saving gaps and overlaps, and dates on reporting window boundaries.
"""

from datetime import date, datetime, timedelta
from random import Random

_EDGE_DAYS = [
    "2023-06-30",
    "2023-07-01",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-10",
    "2024-06-30",
    "2024-07-01",
    "2024-08-31",
    "2024-09-30",
    "2024-10-01",
    "2024-12-31",
]
_STAGES = [
    "Closed Won",
    " closed won ",
    "Closed Won",
    "Closed Lost",
    "closed lost - nurture",
    "Demo Set",
    "Qualified",
    "Closed Won - Pending",
    "Closed Won\t",
    "",
    None,
]
_SOURCES = [
    "Facebook",
    " ig ",
    "Campaign",
    "Cold Call",
    "cold-call",
    "Social Media",
    "YouTube via Google",
    "Google",
    "Referral",
    "Word of Mouth",
    "100% off",
    "it's ${a}",
    "朋友",
    "é\xa0",
    "",
    None,
]
_REASONS = [
    "No Demo Held",
    "no demo held, price",
    "Price",
    "price too high",
    "Postponed",
    "POS",
    "Bad Fit",
    "Non-Responsive",
    "No Decision / Non-Responsive",
    "Cerró",
    "",
    None,
    None,
]
_NOTES = [
    "Too pricey, far too PRICEY",
    'Said "later"\r\nsee C:\\deals',
    "café fermé 🙁 déjà",
    "四个汉字",
    "-",
    "",
    None,
]
_LISTS = [
    "['pizza']",
    "['pizza', 'Sushi']",
    '["pizza", "Sushi"]',
    "['Sushi','pizza']",
    "[' pizza ', '']",
    "['a, b', 'a, b']",
    "['café', '点心']",
    "[null, 'x']",
    "'solo'",
    "['joe's']",
    "['a'] and more",
    "['cut",
    "[]",
    "[ '' ]",
    " NaN ",
    "",
    None,
]
_AMOUNTS = [
    "US$\xa01\xa0000,50",
    "US$2,345",
    "-70,005",
    "0",
    "US$1,234.56",
    "n/a",
    "",
    None,
]
_MONTHS = [
    "Dec-23",
    "jan-24",
    "JAN-24",
    "Mar-24",
    "Jun-24",
    "Jul-24",
    "Q3-23",
    "",
    None,
]


class _RandomDataGenerator(Random):
    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a random ID, skewed so that `<prefix>0` occurs a third of the time."""
        valid_id = f"{prefix}{self.randrange(1, cardinality)}"
        malformed_id = self.choice(
            [None, None, "", valid_id.lower(), f"{valid_id} ", "a:b"]
        )
        return self.choices([f"{prefix}0", valid_id, malformed_id], [5, 9, 1])[0]

    def day(self) -> str:
        random_date = date(2023, 5, 1) + timedelta(self.randrange(540))
        return self.choice(
            [self.choice(_EDGE_DAYS), random_date.isoformat(), random_date.isoformat()]
        )

    def short_date(self) -> str | None:
        day = self.day()
        invalid_date = self.choice(["", "0023-02-29", f"{day} 10:00:00", "1999-12-31"])
        return self.choices(
            [f"00{day[2:]}", day, day[2:], None, invalid_date], [8, 2, 1, 3, 1]
        )[0]

    def time_text(self) -> str | None:
        time_suffix = self.choice(
            ["", " 02:30:00", "T23:59:59.999Z", " 23:30:00-08:00", " 09:00:00 "]
        )
        invalid_timestamp = self.choice(
            ["", "TBD", "2024-02-30", "2024-01-01 24:00:00", "0024-03-05"]
        )
        return self.choices(
            [self.day() + time_suffix, None, invalid_timestamp], [11, 3, 1]
        )[0]

    def moment(self, days: list[str]) -> datetime:
        time_of_day = self.choice(
            ["00:00:00", "00:00:00", "01:30:00", "02:30:00", "23:59:59.5"]
        )
        return datetime.fromisoformat(f"{self.choice(days)} {time_of_day}")

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all ten raw tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    keywords = [
        "ig",
        " Google ",
        "%",
        "'",
        "${a}",
        "_",
        "price",
        "POS",
        "cerró",
        " ",
        None,
    ]
    boundary_dates = [*map(date.fromisoformat, _EDGE_DAYS), date.min, date.max, None]
    tables = {
        "leads": rng.with_copies([_generate_lead(rng) for _ in range(500)]),
        "opportunities": rng.with_copies(
            [_generate_opportunity(rng) for _ in range(300)]
        ),
        "opportunity_changes": rng.with_copies(
            [_generate_change(rng, n) for n in range(300)]
        ),
        "lead_touches": rng.with_copies([_generate_touch(rng, n) for n in range(500)]),
        "expenses_advertising": _generate_sheet(rng, 12, advertising=_AMOUNTS),
        "expenses_salary_and_commissions": _generate_sheet(
            rng, 12, outbound_sales_team=_AMOUNTS, inbound_sales_team=_AMOUNTS
        ),
        "expenses_by_channel": _generate_sheet(
            rng, 40, source_text=_SOURCES, amount=_AMOUNTS
        ),
        "keyword_rules": [
            {
                "rule_id": n,
                "rule_set": rng.choice(
                    ["channel", "channel", "reason", "reason", "Channel"]
                ),
                "priority": rng.randrange(-1, 3),
                "keyword": rng.choice(keywords),
                "group_name": rng.choice(["SEARCH", "PRICE", "it's new", "OTHER"]),
            }
            for n in rng.sample(range(40), 40)
        ],
        "report_periods": [
            {
                "period_name": f"P{n}",
                "start_date": start_date,
                "end_date": rng.choice(boundary_dates),
            }
            for n, start_date in enumerate(boundary_dates * 2)
        ],
    }
    later_opportunities = tables["opportunities"][40:] + [
        _generate_opportunity(rng) for _ in range(40)
    ]
    return {**tables, "opportunities_later": later_opportunities}


def _generate_lead(rng: _RandomDataGenerator) -> dict:
    sales = f"{rng.randrange(1, 40) * 250},{rng.randrange(2)}"
    return {
        "lead_id": rng.key("L", 400),
        "form_submission_date": rng.short_date(),
        "sales_call_count": rng.choice([0, 3, None]),
        "sales_text_count": rng.choice([1, 900, None]),
        "first_sales_call_date": rng.time_text(),
        "first_text_sent_date": rng.time_text(),
        "first_meeting_booked_date": rng.time_text(),
        "last_sales_activity_date": rng.time_text(),
        "predicted_sales": rng.choice(
            [sales] * 8 + ["0", "-0", "-20000", "1,5E+04", "nan", None]
        ),
        "marketplaces_used": rng.choice(_LISTS),
        "online_ordering_used": rng.choice(_LISTS),
        "cuisine_types": rng.choice(_LISTS),
        "location_count": rng.choice(["1", "2.0", "2.5", "0", "-3", "3+", None]),
        "connected_with_decision_maker": rng.choice([True, False, None]),
        "status": rng.choice(["New", " working ", "Nurture", "Converted", "", None]),
        "converted_opportunity_id": rng.choice(
            [rng.key("O", 220), rng.key("O", 220), None]
        ),
    }


def _generate_opportunity(rng: _RandomDataGenerator) -> dict:
    return {
        "opportunity_id": rng.key("O", 200),
        "stage_name": rng.choice(_STAGES),
        "lost_reason_c": rng.choice(_REASONS),
        "closed_lost_notes_c": rng.choice(_NOTES),
        "business_issue_c": rng.choice(_NOTES),
        "how_did_you_hear_about_us_c": rng.choice(_SOURCES),
        "created_date": rng.time_text(),
        "demo_held": rng.choice([True, False, None]),
        "demo_set_date": rng.short_date(),
        "demo_time": rng.time_text(),
        "close_date": rng.short_date(),
        "account_id": rng.key("A", 120),
    }


def _generate_change(rng: _RandomDataGenerator, change_id: int) -> dict:
    changed_at = rng.moment(
        ["2024-10-05", "2024-10-31", "2024-11-02", "2024-11-03", "2024-12-01"]
    )
    return {
        **_generate_opportunity(rng),
        "opportunity_id": rng.key("O", 60) or "O0",
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": changed_at
        + timedelta(hours=rng.choice([0, 23.5, 24, 24.5, 900])),
        "is_deleted": rng.random() < 0.15,
    }


def _generate_touch(rng: _RandomDataGenerator, touch_id: int) -> dict:
    return {
        "touch_id": touch_id,
        "lead_id": rng.key("L", 150),
        "touched_at": rng.moment(_EDGE_DAYS),
        "touch_type": rng.choice(
            ["call", " Call ", "MEETING", "call\t", "email", None]
        ),
        "source_text": rng.choice(_SOURCES),
        "rep_id": rng.choice([1, 1, 2, 3, 4, None]),
    }


def _generate_sheet(
    rng: _RandomDataGenerator, num_rows: int, **choices: list
) -> list[dict]:
    columns = {"month": _MONTHS, **choices}
    rows = [
        {name: rng.choice(values) for name, values in columns.items()}
        for _ in range(num_rows)
    ]
    return rows + rows[:3]
