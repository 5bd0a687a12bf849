"""Text classification using an analyst-maintained table of keyword rules.

The table has `rule_id`, `priority`, `keyword` and `group_name`. A rule matches when the text
contains its keyword. The match with the lowest priority value is selected, with ties broken by
the lowest id.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.keywords import OTHER, Rules, first_match
from funnelworks.functions.parsing import label
from funnelworks.functions.sqltext import literal, literals
from funnelworks.operators.frames import create_literal_df, derive, project, summarize
from funnelworks.operators.skew import salted_join

# Maximum number of rules inlined into one expression; more would exceed the codegen method limit.
MAX_INLINE_RULES = 100


@dataclass(frozen=True)
class RuleTable:
    """A rule set too large to inline, kept as a DataFrame and identified by its hash `digest`."""

    rows: DataFrame = field(repr=False)
    digest: int


def load_rules(rules_df: DataFrame, rule_set: str) -> Rules | RuleTable:
    """Load one `rule_set` from a rule table, in a form accepted by `classify_by_keywords`."""
    valid_rules_df = _normalize_rules(
        rules_df.filter(f"rule_set = {literal(rule_set)}")
    )
    collected_rules = valid_rules_df.take(MAX_INLINE_RULES + 1)
    if len(collected_rules) > MAX_INLINE_RULES:
        return RuleTable(
            valid_rules_df,
            summarize(valid_rules_df, digest="bit_xor(xxhash64(*))").first().digest,
        )
    return tuple((rule.keyword, rule.group_name) for rule in sorted(collected_rules))


def rules_to_df(spark: SparkSession, rules: Rules | RuleTable) -> DataFrame:
    """Return the `keyword` and `group_name` of each rule, in no particular order."""
    if isinstance(rules, RuleTable):
        return rules.rows.select("keyword", "group_name")
    return create_literal_df(spark, rules, keyword="STRING", group_name="STRING")


def apply_rule_table(
    df: DataFrame,
    column: str,
    rules: DataFrame,
    *,
    group: str,
    rule_id: str,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add the `group` and `rule_id` of the best matching rule for the normalized text in `column`.

    Unmatched text is assigned to OTHER, and null text gets a null group. A small rule table is
    inlined as an expression to avoid a shuffle; a large one is applied with a join.
    """
    valid_rules_df = _normalize_rules(rules)
    collected_rules = valid_rules_df.take(max_inline_rules + 1)
    if len(collected_rules) > max_inline_rules:
        keyed_df = derive(df, _text_id=f"md5({column})")
        matched_df = salted_join(
            keyed_df,
            _select_best_rules(df, column, valid_rules_df),
            ["_text_id"],
            "left",
        )
        group_expr = "_rule.group_name"
        rule_id_expr = "_rule.rule_id"
    else:
        sorted_rules = sorted(collected_rules)
        keyword_indices = [
            (rule.keyword, literal(i)) for i, rule in enumerate(sorted_rules)
        ]
        matched_df = derive(df, _rule=first_match(column, keyword_indices, "int(NULL)"))
        group_expr = (
            f"get(array({literals(rule.group_name for rule in sorted_rules)}), _rule)"
        )
        rule_id_expr = (
            f"get(array({literals(rule.rule_id for rule in sorted_rules)}), _rule)"
        )
    output_exprs = {
        group: f"if({column} IS NULL, NULL, coalesce({group_expr}, {literal(OTHER)}))",
        rule_id: f"bigint({rule_id_expr})",
    }
    return project(matched_df, *df.columns, **output_exprs)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized_df = project(
        rules, "priority", "rule_id", "group_name", keyword=label("keyword")
    )
    return normalized_df.filter("keyword <> ''")


def find_keyword_matches(
    df: DataFrame, column: str, keywords_df: DataFrame
) -> DataFrame:
    """Return each row of `keywords_df` once per occurrence of its `keyword` in a distinct text.

    `text_id` is the text's MD5 hash, and `whole_word` is true if no A-Z is adjacent to the match.
    Each text is exploded into substrings of every keyword length, which are joined to the keywords.
    The cost therefore scales with the number of distinct lengths, not the number of keywords.
    """
    keyword_lengths = [
        length
        for (length,) in keywords_df.selectExpr("length(keyword)").distinct().collect()
    ]
    texts_df = derive(project(df, text=column).distinct(), text_id="md5(text)")
    lengths_df = derive(
        texts_df,
        size=f"explode(CAST(array({literals(keyword_lengths)}) AS ARRAY<INT>))",
    )
    positions_df = derive(
        lengths_df.filter("size <= length(text)"),
        start="explode(sequence(1, length(text) - size + 1))",
    )
    adjacent_chars_expr = "if(start > 1, substring(text, start - 1, 1), '') || substring(text, start + size, 1)"
    substrings_df = project(
        positions_df,
        "text_id",
        keyword="substring(text, start, size)",
        whole_word=f"({adjacent_chars_expr}) NOT RLIKE '[A-Z]'",
    )
    return salted_join(substrings_df, keywords_df, ["keyword"], "inner")


def _select_best_rules(df: DataFrame, column: str, rules: DataFrame) -> DataFrame:
    """Return the best `_rule` for each matched `_text_id`. Supports any number of rules."""
    keyword_rules_df = summarize(
        rules, "keyword", _rule="min(struct(priority, rule_id, group_name))"
    )
    return summarize(
        find_keyword_matches(df, column, keyword_rules_df),
        "text_id AS _text_id",
        _rule="min(_rule)",
    )
