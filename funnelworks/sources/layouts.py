"""Partitioning and sort order for tables queried or updated by date, shared by all writers."""

from dataclasses import dataclass

from funnelworks.functions.lifecycle import START_MONTH

# The column name used in a table's partition directories.
PARTITION_COLUMN = "part"

FUNNEL_MONTH = "trunc(dt, 'month')"


@dataclass(frozen=True)
class TableLayout:
    """A SQL partition expression (`split_by`) and the sort columns within each partition."""

    split_by: str
    sort_by: tuple[str, ...] = ()


# Funnels filter deals by start date and all other reports by close date. Sorting by close date
# enables file skipping for those too, and clusters open deals (the ones that change) in few files.
_OPPORTUNITY_LAYOUT = TableLayout(START_MONTH, ("close_date",))

LAYOUTS = {
    "fact_opportunity": _OPPORTUNITY_LAYOUT,
    "live_opportunities": _OPPORTUNITY_LAYOUT,
    "funnel_daily": TableLayout(FUNNEL_MONTH),
}
