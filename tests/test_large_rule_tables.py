"""Verify that jobs return the same rows whether rules are inlined or applied with joins."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelworks import Model
from funnelworks.analytics.touches import removal_effect_attribution
from funnelworks.functions.keywords import CHANNEL_RULES, REASON_RULES
from funnelworks.learning.keywords import (
    find_closest_keywords,
    build_keyword_vocabulary,
    suggest_keyword_rules,
)
from funnelworks.operators.markov import MAX_DIRECT_STATES
from funnelworks.operators.rule_table import MAX_INLINE_RULES, RuleTable
from funnelworks.quality.mappings import keyword_match_review
from funnelworks.streaming import feeds
from tests.builders import make_df
from tests.comparison import assert_same_rows

JOBS = (
    suggest_keyword_rules,
    keyword_match_review,
    removal_effect_attribution,
    feeds.stream_funnel_daily,
    feeds.stream_won_deal_value,
    feeds.stream_current_opportunities,
    feeds.stream_feed_quality,
)


def make_model_with_rules(spark, source, rules):
    rows = [(index, index, *rule) for index, rule in enumerate(rules)]
    schema = "rule_id BIGINT, priority INT, rule_set STRING, keyword STRING, group_name STRING"
    return Model(spark, source).with_rule_table(make_df(spark, rows, schema))


@pytest.fixture(scope="module")
def results(new_session, awkward):
    """Run each job with the built-in rules and with a table padded with non-matching rules."""
    padding_rules = [(f"#{index}#", "IDLE") for index in range(MAX_INLINE_RULES)]
    rule_sets = {"channel": CHANNEL_RULES, "reason": REASON_RULES}
    all_rules = [
        (name, *rule)
        for name, rules in rule_sets.items()
        for rule in (*rules, *padding_rules)
    ]

    def run_job(job, use_rule_table):
        spark = new_session({"spark.sql.shuffle.partitions": "2"})
        model = (
            make_model_with_rules(spark, awkward, all_rules)
            if use_rule_table
            else Model(spark, awkward)
        )
        assert isinstance(model.channel_rules, RuleTable) == use_rule_table
        return job(spark, model).collect()

    with ThreadPoolExecutor(2 * len(JOBS)) as pool:
        return {
            job: [
                pool.submit(run_job, job, use_rule_table)
                for use_rule_table in (False, True)
            ]
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_non_matching_rules_do_not_change_results(results, job):
    inline_rows, join_rows = (future.result() for future in results[job])
    assert inline_rows
    assert_same_rows(join_rows, inline_rows)


def test_fuzzy_match_allows_typos_at_any_position_within_edit_limit(spark):
    word = "FOODFESTIVAL"
    typos = {
        word[:pos] + replacement + word[pos + 1 :]
        for pos in range(12)
        for replacement in ("", "X", "XX")
    }
    spellings = [("channel", letters) for letters in [*typos, "XOODXESTXVAL", "FOOD"]]
    candidates_df = make_df(spark, spellings, "rule_set STRING, letters STRING")
    vocabulary = build_keyword_vocabulary(
        spark, {"channel": (("FOOD FESTIVAL", "EVENT"), ("24/7", "HOURS"))}
    )
    matches_df = candidates_df.selectExpr("letters", "md5(letters) AS spelling").join(
        find_closest_keywords(candidates_df, vocabulary), "spelling"
    )
    groups = dict(matches_df.select("letters", "alike.known.group_name").collect())
    assert groups == dict.fromkeys(typos, "EVENT")


def test_attribution_rejects_channel_groups_exceeding_markov_state_limit(
    spark, small_firm
):
    rules = [("channel", f"#{n}#", f"GROUP_{n}") for n in range(MAX_DIRECT_STATES + 1)]
    with pytest.raises(ValueError, match="channel groups"):
        removal_effect_attribution(
            spark, make_model_with_rules(spark, small_firm, rules)
        )
