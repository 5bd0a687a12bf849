"""Forecast monthly wins per channel group.

A single group has too few monthly wins to estimate its own seasonality. Instead, the recent
company-wide level is scaled by last year's seasonal index and allocated by each group's share.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import CLOSE_MONTH, WON
from funnelworks.functions.sqltext import literal
from funnelworks.operators.frames import derive, project, summarize, with_grand_totals
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import REPORTING_PERIOD

# Number of trailing months averaged to estimate the level.
_LEVEL_MONTHS = 6

# Damping factor for seasonality, since one year provides only a single noisy observation.
_SEASON_WEIGHT = 0.5

# Pseudocount added to both terms of the seasonal ratio, shrinking low-volume ratios towards 1.
_SEASON_PRIOR = 10


def forecast_wins(opportunities: DataFrame, as_of: date, months: int) -> DataFrame:
    """Return forecast and actual wins for the `months` after the month ending on `as_of`."""
    if not 1 <= months <= 12:
        raise ValueError("the forecast looks from 1 to 12 months ahead")
    as_of_month = literal(as_of.replace(day=1))
    wins = project(
        opportunities.filter(WON),
        "channel_group",
        known=f"close_date <= {literal(as_of)}",
        ahead=f"int(months_between({CLOSE_MONTH}, {as_of_month}))",
    )

    def count_past_wins(start_offset: int, end_offset: int) -> str:
        return f"count_if(known AND ahead BETWEEN {start_offset} AND {end_offset})"

    horizon = range(1, months + 1)
    channel_stats = summarize(
        wins,
        "channel_group",
        history="1 - min(ahead) FILTER (WHERE known)",
        recent=count_past_wins(1 - _LEVEL_MONTHS, 0),
        last_year=count_past_wins(-11, 0),
        recent_a_year_ago=count_past_wins(-11 - _LEVEL_MONTHS, -12),
        a_year_ago=f"array({', '.join(count_past_wins(n - 12, n - 12) for n in horizon)})",
        actual=f"array({', '.join(f'count_if(ahead = {n})' for n in horizon)})",
    )
    base = f"sum(recent_a_year_ago) / {_LEVEL_MONTHS} + {_SEASON_PRIOR}"
    ratios = ", ".join(
        f"(sum(a_year_ago[{n - 1}]) + {_SEASON_PRIOR}) / ({base})" for n in horizon
    )
    with_totals = with_grand_totals(
        channel_stats.filter("history IS NOT NULL"),
        level=f"sum(recent) / least(max(history), {_LEVEL_MONTHS})",
        weights="sum(recent + last_year)",
        season=f"if(max(history) >= {12 + _LEVEL_MONTHS}, array({ratios}), NULL)",
    )
    share = "coalesce(try_divide(recent + last_year, weights), 0)"
    return project(
        derive(with_totals, n=f"explode(sequence(0, {months - 1}))"),
        f"add_months({as_of_month}, n + 1) AS month",
        "channel_group",
        actual_wins="actual[n]",
        forecast_wins=f"level * {share} * (1 + {_SEASON_WEIGHT} * (coalesce(season[n], 1) - 1))",
    )


def wins_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORTING_PERIOD.end,
    months: int = 3,
) -> DataFrame:
    """Forecast wins per channel group from history up to `as_of`, alongside actuals."""
    return forecast_wins(open_model(spark, source).opportunities(), as_of, months)
