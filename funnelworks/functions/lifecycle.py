"""SQL definitions of won, lost, demo set and demo held for the opportunity fact table.

All reports share these definitions to keep their metrics consistent.
"""

from funnelworks.functions.sqltext import literal

# Normalized terminal CRM stages, and the loss reason group for a missed demo.
WON_STAGE = "CLOSED WON"
LOST_STAGE_PREFIX = "CLOSED LOST"
NO_SHOW_GROUP = "NO_SHOW"

# Wins require an exact match, so CLOSED WON - PENDING is still open. Losses have sub-stages.
# Both predicates are null for a null stage, which filters and counts treat as false.
WON = f"(stage_name = {literal(WON_STAGE)})"
LOST = f"startswith(stage_name, {literal(LOST_STAGE_PREFIX)})"
CLOSED = f"coalesce({WON} OR {LOST}, false)"
OUTCOME = f"CASE WHEN {WON} THEN 'won' WHEN {LOST} THEN 'lost' ELSE 'open' END"

# The CRM keeps the scheduled demo time regardless of attendance, and reps often omit the booking
# date. A demo time therefore implies the demo was set, and also held unless it was a no-show.
NO_SHOW = f"(loss_reason_group <=> {literal(NO_SHOW_GROUP)})"
DEMO_SET = "(coalesce(demo_set_date, demo_held_date) IS NOT NULL)"
DEMO_HELD = f"(demo_held_date IS NOT NULL AND NOT {NO_SHOW})"

# Row-level inconsistencies flagged by the data quality checks.
NO_SHOW_WITH_DEMO_TIME = f"(demo_held_date IS NOT NULL AND {NO_SHOW})"
START_BEFORE_CREATED = "(opp_start_date < created_date)"
CLOSE_BEFORE_START = "(close_date < opp_start_date)"

START_MONTH = "trunc(opp_start_date, 'month')"
CLOSE_MONTH = "trunc(close_date, 'month')"
CYCLE_DAYS = "datediff(close_date, opp_start_date)"
