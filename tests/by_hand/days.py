"""Shorthand for dates and timestamps in 2024."""

from datetime import date, datetime

JAN, FEB, MAR, APR, MAY, JUN, JUL = (date(2024, month, 1) for month in range(1, 8))


def day(month_and_day: str) -> date:
    return date.fromisoformat(f"2024-{month_and_day}")


def midnight(month_and_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-{month_and_day}")


PERIODS = [
    {"period_name": "January", "start_date": JAN, "end_date": day("01-31")},
    {"period_name": "nine days", "start_date": day("01-02"), "end_date": day("01-10")},
    {"period_name": "reversed", "start_date": JUL, "end_date": JAN},
    {"period_name": "endless", "start_date": JAN, "end_date": None},
]
