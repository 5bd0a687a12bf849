"""Audits of the keyword rules against the source and reason values found in the data."""

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.keywords import Rules
from funnelworks.functions.lifecycle import LOST, WON
from funnelworks.functions.sqltext import literal
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    build_sum_measures,
)
from funnelworks.operators.rule_table import (
    RuleTable,
    apply_rule_table,
    find_keyword_matches,
)
from funnelworks.operators.rules import classify_by_keywords
from funnelworks.plans.model import Model, Source, open_model


def count_text_usage(
    typed_df: DataFrame, column: str, rules: Rules | RuleTable
) -> DataFrame:
    """Return each distinct `text_key` of a column with its `group_name` and opportunity counts."""
    counts_df = summarize(
        typed_df.filter(f"{column} IS NOT NULL"),
        f"{column} AS text_key",
        opportunities="count(*)",
        closed_won=f"count_if({WON})",
        closed_lost=f"count_if({LOST})",
    )
    return classify_by_keywords(counts_df, "text_key", rules, "group_name")


def find_ambiguous_matches(usage: DataFrame, rules: Rules | RuleTable) -> DataFrame:
    """Find `count_text_usage` values that match no group, several groups, or only inside a word."""
    match_fn = _match_by_join if isinstance(rules, RuleTable) else _match_inline
    findings_df = project(
        match_fn(usage, rules),
        "text_key",
        "group_name",
        """CASE
            WHEN groups_matched = 0 THEN 'unmapped'
            WHEN groups_matched > 1 THEN 'ambiguous'
            WHEN NOT whole_word THEN 'inside_word'
        END AS finding""",
        "groups_matched",
        "opportunities",
    )
    return findings_df.filter("finding IS NOT NULL")


def count_group_reassignments(usage: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Aggregate `count_text_usage` output by current group and new group under `rule_table`."""
    reclassified_df = apply_rule_table(
        usage, "text_key", rule_table, group="new_group", rule_id="rule"
    )
    return summarize(
        reclassified_df,
        "group_name AS old_group",
        "new_group",
        texts="count(*)",
        **build_sum_measures("opportunities", "closed_won", "closed_lost"),
    )


def get_rule_sets(model: Model) -> dict[str, tuple[str, Rules | RuleTable]]:
    """Map each rule set name to the typed column it classifies and its keyword rules."""
    return {
        "channel": ("source_channel", model.channel_rules),
        "reason": ("lost_reason", model.reason_rules),
    }


def keyword_match_review(spark: SparkSession, source: Source) -> DataFrame:
    """List the values with no keyword match, an ambiguous match or only a partial-word match."""
    model, finding_dfs = open_model(spark, source), []
    for name, (column, rules) in get_rule_sets(model).items():
        flagged_df = find_ambiguous_matches(
            count_text_usage(model["typed_opportunities"], column, rules), rules
        )
        finding_dfs.append(flagged_df.selectExpr(f"{literal(name)} AS rule_set", "*"))
    return union_by_name(*finding_dfs)


def rule_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Preview how replacing the current rules with `keyword_rules` reclassifies opportunities."""
    model, impact_dfs = open_model(spark, source), []
    for name, (column, rules) in get_rule_sets(model).items():
        new_rules_df = model.raw("keyword_rules").filter(f"rule_set = {literal(name)}")
        reassignments_df = count_group_reassignments(
            count_text_usage(model["typed_opportunities"], column, rules), new_rules_df
        )
        impact_dfs.append(
            reassignments_df.selectExpr(f"{literal(name)} AS rule_set", "*")
        )
    return union_by_name(*impact_dfs)


def _match_inline(usage: DataFrame, rules: Rules) -> DataFrame:
    """Add a `groups_matched` count and a `whole_word` flag for any whole-word keyword match."""
    conditions_by_group = defaultdict(list)
    for keyword, group in rules:
        conditions_by_group[group].append(f"contains(text_key, {literal(keyword)})")
    match_exprs = [
        f"int({' OR '.join(conditions)})" for conditions in conditions_by_group.values()
    ]
    keyword_pattern = "|".join(re.escape(keyword) for keyword, _ in rules)
    whole_word_pattern = literal(f"(?<![A-Z])(?:{keyword_pattern})(?![A-Z])")
    return derive(
        usage,
        groups_matched=" + ".join(["0", *match_exprs]),
        whole_word=f"text_key RLIKE {whole_word_pattern}",
    )


def _match_by_join(usage: DataFrame, rules: RuleTable) -> DataFrame:
    """Add the match columns of `_match_inline` using a join, to scale to any number of rules."""
    matches_df = summarize(
        find_keyword_matches(
            usage, "text_key", rules.rows.select("keyword", "group_name").distinct()
        ),
        "text_id",
        groups_matched="count(DISTINCT struct(group_name))",
        whole_word="bool_or(whole_word)",
    )
    joined_df = derive(usage, text_id="md5(text_key)").join(
        matches_df, "text_id", "left"
    )
    return derive(joined_df, groups_matched="int(coalesce(groups_matched, 0))")
