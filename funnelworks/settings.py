"""Business parameters and job defaults."""

from dataclasses import dataclass
from datetime import date

from funnelworks.functions.sqltext import literal


@dataclass(frozen=True)
class Period:
    """A reporting window with inclusive start and end dates."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period from a string such as `2024-01-01..2024-06-30`."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate testing whether a date or timestamp falls within the period."""
        return f"(CAST({date_expr} AS DATE) BETWEEN {literal(self.start)} AND {literal(self.end)})"


@dataclass(frozen=True)
class DealValue:
    """Customer revenue model: a monthly fee plus a share of sales, over a number of months."""

    fee: float = 500.0
    take_rate: float = 0.05
    months: int = 12

    def monthly_revenue(self, sales_expr: str) -> str:
        """Return a SQL expression for a customer's monthly revenue, treating null sales as zero."""
        fee = literal(float(self.fee))
        take_rate = literal(float(self.take_rate))
        return f"({fee} + {take_rate} * coalesce({sales_expr}, 0D))"

    def lifetime_value(self, sales_expr: str) -> str:
        """Return a SQL expression for a customer's total revenue over all months."""
        return f"({self.monthly_revenue(sales_expr)} * {literal(self.months)})"


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2024, 6, 30))
PREVIOUS_PERIOD = Period(date(2023, 7, 1), date(2023, 12, 31))
DEFAULT_DEAL_VALUE = DealValue()

# Snapshot date of the CRM extracts. Ages and idle times are computed as of this date.
EXTRACT_DATE = date(2024, 9, 30)

# The last day that the change feed covers.
FEED_END_DATE = date(2024, 12, 31)

# Models are trained on data before this date and tested on data from this date onward.
TRAINING_CUTOFF = date(2024, 1, 1)
