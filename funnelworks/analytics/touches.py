"""Marketing channel attribution and sales rep activity, based on lead touches.

`touches` is the raw feed and may contain duplicates. `links` pairs a `lead_id` with the
`opportunity_id` it converted to; pairs may be duplicated and either id may be null.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.keywords import CHANNEL_RULES, OTHER, Rules
from funnelworks.functions.lifecycle import WON
from funnelworks.functions.parsing import label
from funnelworks.functions.sqltext import literal
from funnelworks.operators.frames import (
    create_literal_df,
    derive,
    project,
    union_by_name,
    summarize,
    summarize_by_id,
    build_sum_measures,
)
from funnelworks.operators.markov import MAX_DIRECT_STATES, solve_chain
from funnelworks.operators.ranking import with_rank_by_count
from funnelworks.operators.rule_table import RuleTable, rules_to_df
from funnelworks.operators.rules import classify_by_keywords
from funnelworks.operators.sequences import partition_into_slices, with_window_columns
from funnelworks.operators.skew import HotKeys, hot_keys, salted_join
from funnelworks.plans.model import Source, open_model

UNATTRIBUTED = "UNATTRIBUTED"

_ORDER_COLUMNS = ("touched_at", "touch_id")

# Start and terminal states of a journey. Parentheses avoid collisions with channel group names.
_START = "(start)"
_CONVERSION = "(conversion)"
_DROP = "(drop)"


def get_marketing_touches(
    touches: DataFrame, rules: Rules = CHANNEL_RULES
) -> DataFrame:
    """Return deduplicated touches that have a source and a lead, with their `channel_group`."""
    valid_touches = touches.filter("lead_id IS NOT NULL AND source_text IS NOT NULL")
    normalized = derive(valid_touches, source_text=label("source_text"))
    classified = classify_by_keywords(normalized, "source_text", rules, "channel_group")
    return classified.select("lead_id", *_ORDER_COLUMNS, "channel_group").distinct()


def attribute_wins(
    fact: DataFrame,
    links: DataFrame,
    touches: DataFrame,
    rules: Rules = CHANNEL_RULES,
    hot_links: HotKeys | None = None,
    hot_leads: HotKeys | None = None,
) -> DataFrame:
    """Attribute each month's wins to channels using first-touch, last-touch and linear models.

    A win counts the touches of all its leads up to its close date. To avoid joining wins to
    individual touches, each link joins to one row of its lead's cumulative history as of that day.
    """
    groups = dict.fromkeys([*(group for _, group in rules), OTHER])
    counters = {f"touches_{i}": group for i, group in enumerate(groups)}
    measures = {
        "first_touch": "min(first_touch)",
        "last_touch": "max(last_touch)",
        **{counter: f"sum({counter})" for counter in counters},
    }

    dated_wins = fact.filter(
        f"{WON} AND opportunity_id IS NOT NULL AND close_date IS NOT NULL"
    )
    wins = summarize(dated_wins, "opportunity_id", day="min(close_date)")
    won_links = salted_join(
        links.dropna().distinct(), wins, ["opportunity_id"], "inner", hot_links
    )

    touch_struct = f"struct({', '.join(_ORDER_COLUMNS)}, channel_group)"
    touch_events = project(
        get_marketing_touches(touches, rules),
        "lead_id",
        day="date(touched_at)",
        first_touch=touch_struct,
        last_touch=touch_struct,
        **{
            name: f"int(channel_group = {literal(group)})"
            for name, group in counters.items()
        },
    )
    join_keys = ["lead_id", "day"]
    daily = summarize_by_id(
        union_by_name(touch_events, project(won_links, *join_keys, wanted="true")),
        *join_keys,
        **measures,
        wanted="bool_or(wanted)",
    )
    window = "OVER (PARTITION BY lead_id ORDER BY day)"
    cumulative = derive(
        daily, **{name: f"{expr} {window}" for name, expr in measures.items()}
    )
    history_at_close = cumulative.filter("wanted AND first_touch IS NOT NULL")
    link_history = salted_join(
        won_links, history_at_close, join_keys, "inner", hot_leads
    )
    per_win = summarize_by_id(
        union_by_name(link_history, wins), "opportunity_id", "day", **measures
    )
    return _allocate_credit(per_win, counters)


def _allocate_credit(per_win: DataFrame, counters: dict[str, str]) -> DataFrame:
    touch_count = " + ".join(counters)
    shares = ", ".join(
        f"{literal(group)}, {c} / ({touch_count})" for c, group in counters.items()
    )
    credits = per_win.selectExpr(
        "trunc(day, 'month') AS month",
        f"coalesce(first_touch.channel_group, {literal(UNATTRIBUTED)}) AS first_group",
        f"coalesce(last_touch.channel_group, {literal(UNATTRIBUTED)}) AS last_group",
        f"""explode(if(first_touch IS NULL, map({literal(UNATTRIBUTED)}, 1D), map({shares})))
            AS (channel_group, share)""",
    )
    return summarize(
        credits.filter("share > 0"),
        "month",
        "channel_group",
        first_touch_wins="count_if(channel_group = first_group)",
        last_touch_wins="count_if(channel_group = last_group)",
        linear_wins="sum(share)",
    )


def count_journey_transitions(
    marketing_touches: DataFrame, links: DataFrame, hot_leads: HotKeys
) -> DataFrame:
    """Count `origin` to `destination` transitions in lead journeys from `get_marketing_touches`."""
    sliced = partition_into_slices(
        marketing_touches, "lead_id", _ORDER_COLUMNS, hot_leads
    )
    windowed = with_window_columns(
        sliced, "lead_id", _ORDER_COLUMNS, value="channel_group"
    )
    touch_transitions = project(
        windowed,
        origin=f"coalesce(previous, {literal(_START)})",
        destination="channel_group",
    )
    converted = derive(
        links.dropna().select("lead_id").distinct(), ending=literal(_CONVERSION)
    )
    terminal_transitions = project(
        windowed.filter("following IS NULL").join(converted, "lead_id", "left"),
        origin="channel_group",
        destination=f"coalesce(ending, {literal(_DROP)})",
    )
    return summarize(
        union_by_name(touch_transitions, terminal_transitions),
        "origin",
        "destination",
        times="count(*)",
    )


def compute_removal_effects(
    touches: DataFrame,
    links: DataFrame,
    rules: Rules | RuleTable = CHANNEL_RULES,
    hot_leads: HotKeys | None = None,
) -> DataFrame:
    """Compute each channel's removal effect and attribute conversions in proportion to it.

    The removal effect is the relative drop in conversion probability without the channel.
    Spark aggregates all journeys into a Markov chain over the channel groups. The chain has at most
    one row per pair of groups, regardless of touch volume, and is solved on the driver. There may
    be any number of rules, but they may define at most `MAX_DIRECT_STATES` groups.
    """
    rule_groups = (
        rules_to_df(touches.sparkSession, rules).select("group_name").distinct()
    )
    if rule_groups.count() > MAX_DIRECT_STATES:
        raise ValueError(f"the rules name more than {MAX_DIRECT_STATES} channel groups")
    marketing_touches = get_marketing_touches(touches, rules)
    skewed_keys = hot_keys(touches, "lead_id") if hot_leads is None else hot_leads
    transitions = count_journey_transitions(
        marketing_touches, links, skewed_keys
    ).collect()
    groups = {origin for origin, _, _ in transitions} - {_START}
    conversions = sum(
        count for _, destination, count in transitions if destination == _CONVERSION
    )

    def solve_without(removed_group: str | None) -> float:
        remaining = [row for row in transitions if row.origin != removed_group]
        return solve_chain(remaining, _CONVERSION).get(_START, 0.0)

    base_prob = solve_without(None)
    effects = {
        group: max(0.0, 1 - solve_without(group) / base_prob)
        for group in groups
        if base_prob
    }
    credits = create_literal_df(
        touches.sparkSession,
        [
            (group, e, conversions * e / sum(effects.values()))
            for group, e in effects.items()
        ],
        channel_group="STRING",
        removal_effect="DOUBLE",
        attributed_conversions="DOUBLE",
    )
    reach = summarize(
        marketing_touches, "channel_group", journeys="count(DISTINCT lead_id)"
    )
    return reach.join(credits, "channel_group", "left")


def summarize_rep_activity(
    touches: DataFrame,
    links: DataFrame,
    fact: DataFrame,
    hot_links: HotKeys | None = None,
    hot_leads: HotKeys | None = None,
) -> DataFrame:
    """Count each rep's monthly touches, leads and won leads, ranked by won leads per month."""
    won_ids = fact.filter(WON).select("opportunity_id").distinct()
    distinct_links = links.dropna().distinct()
    won_links = salted_join(
        distinct_links, won_ids, ["opportunity_id"], "left_semi", hot_links
    )
    won_leads = derive(won_links.select("lead_id").distinct(), won="true")

    group_keys = ("rep_id", "month")
    rep_touches = project(
        touches.filter("rep_id IS NOT NULL"),
        "touch_id",
        "rep_id",
        "lead_id",
        month="trunc(date(touched_at), 'month')",
        kind=label("touch_type"),
    )
    lead_activity = summarize(
        rep_touches.distinct(),
        *group_keys,
        "lead_id",
        touches="count(*)",
        calls="count_if(kind = 'CALL')",
        meetings="count_if(kind = 'MEETING')",
    )
    rep_activity = summarize(
        salted_join(lead_activity, won_leads, ["lead_id"], "left", hot_leads),
        *group_keys,
        **build_sum_measures("touches", "calls", "meetings"),
        leads_worked="count(lead_id)",
        leads_won="count(won)",
        win_rate="try_divide(count(won), count(lead_id))",
    )
    return with_rank_by_count(rep_activity, "month", "leads_won", "month_rank")


def touch_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute wins to marketing channels using first-touch, last-touch and linear models."""
    model = open_model(spark, source).with_repeats()
    return attribute_wins(
        model["fact_opportunity"],
        model.links(),
        model.raw("lead_touches"),
        model.channel_rules,
        hot_links=model.hot("leads", "converted_opportunity_id"),
        hot_leads=model.hot("leads", "lead_id"),
    )


def removal_effect_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute lead conversions to channels by Markov chain removal effect."""
    model = open_model(spark, source)
    touches = model.raw("lead_touches")
    hot_leads = model.hot("lead_touches", "lead_id")
    return compute_removal_effects(
        touches, model.links(), model.channel_rules, hot_leads
    )


def rep_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Report each sales rep's monthly activity, leads worked and leads won."""
    model = open_model(spark, source).with_repeats()
    return summarize_rep_activity(
        model.raw("lead_touches"),
        model.links(),
        model["fact_opportunity"],
        hot_links=model.hot("leads", "converted_opportunity_id"),
        hot_leads=model.hot("lead_touches", "lead_id"),
    )
