"""Test lookup joins, which must work whether or not the lookup table can be broadcast."""

import pytest

from funnelworks.llm.joins import lookup_join, apply_bloom_filter
from tests.builders import make_df
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_matches_standard_join(cramped, how):
    rows = [(key, "a", n) for n, key in enumerate([*range(-50, 50), *[7] * 60, None])]
    large_df = make_df(cramped, rows, "id BIGINT, kind STRING, _mask INT")
    lookup_rows = [
        (-3, "a", 0),
        (7, "a", 1),
        (7, "a", 2),
        (8, "b", 3),
        (None, "a", 4),
        (9, None, 5),
    ]
    lookup_df = make_df(cramped, lookup_rows, "id INT, kind STRING, finding INT")
    join_keys = ["id", "kind"]
    assert_same_rows(
        lookup_join(large_df, lookup_df, join_keys, how).collect(),
        large_df.join(lookup_df, join_keys, how).collect(),
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(2_000_000), spark.range(0, 2_000_000, 2), ["id"]
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == 1_000_000 and false_positives < 10_000
