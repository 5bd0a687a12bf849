"""Compare skew-resistant operators with their naive equivalents."""

from collections import Counter
from random import Random

import pytest

from funnelworks.operators import skew
from funnelworks.operators.components import connected_components
from funnelworks.operators.markov import compute_absorption_probabilities
from funnelworks.operators.ranking import top_n_per_group
from funnelworks.operators.rule_table import apply_rule_table
from funnelworks.operators.sequences import (
    partition_into_slices,
    with_window_columns,
    with_running_total,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows

SKEWED_KEYS = ["it's hot"] * 400 + [None] * 300 + [f"k{n % 100}" for n in range(500)]


@pytest.fixture(scope="module")
def cramped(new_session):
    """Create a session with a skew threshold of 50 rows per key per task."""
    return new_session({skew.ROWS_PER_TASK_SETTING: "50"})


@pytest.fixture(scope="module")
def many(cramped):
    return make_df(
        cramped, [(key, n) for n, key in enumerate(SKEWED_KEYS)], "key STRING, n INT"
    )


def test_hot_keys_are_detected_and_salted_evenly(many):
    hot_keys = skew.hot_keys(many, "key")
    assert hot_keys == {"it's hot": 8, None: 6}
    salted_df, _ = skew.salt_join_inputs(many, many, "key", hot_keys)
    assert (
        max(Counter(salted_df.select("key", skew.SALT_COLUMN).collect()).values()) < 75
    )


def test_hot_keys_from_counts_match_row_level_detection(many):
    counts_df = many.selectExpr("key", "n % 30 AS part").groupBy("key", "part").count()
    assert skew.hot_keys_from_counts(counts_df, "key", "count") == {
        "it's hot": 8,
        None: 6,
    }


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot", [None, {"it's hot": 2_000, "k1": 50}, {None: 3, "absent": 4}]
)
def test_salted_join_matches_unsalted_join(cramped, many, how, hot):
    lookup_rows = [
        ("it's hot", 1),
        ("it's hot", 2),
        ("k1", 3),
        ("absent", 4),
        (None, 5),
    ]
    lookup_df = make_df(cramped, lookup_rows, "key STRING, partner INT")
    joined_df = skew.salted_join(many, lookup_df, ["key"], how, hot)
    assert_same_rows(joined_df.collect(), many.join(lookup_df, "key", how).collect())


def test_salted_join_rejects_full_outer_join(many):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(many, many, ["key"], "full")


def test_sliced_window_matches_unsliced_window_with_empty_slices(many):
    def collect_window_results(df):
        filtered_df = df.filter("n % 250 < 40")
        result_df = with_window_columns(
            filtered_df, "key", ["n"], value="n", weight="n % 7"
        )
        return result_df.select(
            "key", "n", "previous", "following", "running", "total"
        ).collect()

    sliced_df = partition_into_slices(many, "key", ["n"], skew.hot_keys(many, "key"))
    assert max(Counter(sliced_df.drop("n").collect()).values()) < 75
    assert_same_rows(collect_window_results(sliced_df), collect_window_results(many))


def test_global_running_total(cramped):
    totals_df = with_running_total(cramped.range(200).repartition(5), ["id"], "id")
    assert_same_rows(
        totals_df.collect(), [(n, n * (n + 1) // 2, 19_900) for n in range(200)]
    )


@pytest.mark.parametrize("count", [3, 1_200])
def test_top_n_per_group(spark, count, capsys):
    df = spark.range(3_000).selectExpr("id % 2 AS parity", "id")
    top_df = top_n_per_group(df, ["parity"], "id DESC", count, "place")
    expected = [
        (n % 2, n, (2_999 - n) // 2 + 1) for n in range(3_000 - 2 * count, 3_000)
    ]
    assert_same_rows(top_df.collect(), expected)
    top_df.explain()
    assert (
        "row_number(), 3, Partial" if count == 3 else "_piece"
    ) in capsys.readouterr().out


@pytest.mark.parametrize(
    "rows_per_task", [60, 10_000], ids=["contracted first", "in one task"]
)
def test_connected_components_on_chain_star_and_random_graphs(
    new_session, rows_per_task
):
    rng = Random(1)
    nodes = [f"n{n}" for n in rng.sample(range(700), 700)]
    edges = [(nodes[n], nodes[n + 1]) for n in range(200)]
    edges += [(nodes[300], leaf) for leaf in nodes[301:500]]
    edges += [tuple(rng.sample(nodes[500:], 2)) for _ in range(90)] * 2
    expected_components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected_components[a] | expected_components[b]
        expected_components.update(dict.fromkeys(merged, merged))

    spark = new_session({skew.ROWS_PER_TASK_SETTING: str(rows_per_task)})
    labels = connected_components(make_df(spark, edges, "a STRING, b STRING")).collect()

    assert sorted(node for node, _ in labels) == sorted(expected_components)
    assert all(component in expected_components[node] for node, component in labels)
    assert len({component for _, component in labels}) == len(
        set(expected_components.values())
    )


@pytest.mark.parametrize(
    "max_direct_states", [100, 0], ids=["solved directly", "state by state"]
)
def test_absorption_probabilities(spark, max_direct_states):
    transitions = [
        ("open", "won", 50),
        ("open", "lost", 39),
        ("open", "limbo", 10),
        ("open", None, 1),
        (None, "open", 1),
        (None, "won", 99),
        ("limbo", "void", 1),
        ("void", "limbo", 1),
        ("won", "open", 5),
    ]
    transitions_df = make_df(
        spark, transitions, "origin STRING, destination STRING, times BIGINT"
    )
    win_prob_from_open = (0.5 + 0.01 * 0.99) / (1 - 0.01 * 0.01)
    assert_same_rows(
        compute_absorption_probabilities(
            transitions_df, "won", max_direct_states
        ).collect(),
        [("open", win_prob_from_open), (None, 0.99 + 0.01 * win_prob_from_open)],
    )


def test_absorption_probabilities_are_exact_for_large_chain_with_cycles(spark):
    # A symmetric random walk from state k reaches s12 with probability k / 12. Two extra states
    # cycle 1,000 times on average before entering the walk.
    transitions = [
        (f"s{k}", f"s{k + step}", 1) for k in range(1, 12) for step in (-1, 1)
    ]
    transitions += [("flip", "flop", 1_000), ("flop", "flip", 999), ("flop", "s3", 1)]
    transitions_df = make_df(
        spark, transitions, "origin STRING, destination STRING, times BIGINT"
    )
    assert_same_rows(
        compute_absorption_probabilities(
            transitions_df, "s12", max_direct_states=5
        ).collect(),
        [("flip", 0.25), ("flop", 0.25), *((f"s{k}", k / 12) for k in range(1, 12))],
    )


@pytest.mark.parametrize("max_inline_rules", [100, 0], ids=["in place", "by join"])
def test_rule_table_selects_highest_precedence_match(cramped, max_inline_rules):
    rng = Random(2)

    def random_text(max_length):
        return "".join(rng.choices("AB%_É🙂", k=rng.randint(0, max_length)))

    rules = [(rng.randrange(4), n, random_text(4).lower(), f"G{n}") for n in range(40)]
    rules = [rule for rule in rules if len(rule[2]) != 1]
    texts = [random_text(8) for _ in range(300)] + ["AB"] * 200

    def find_best_match(value):
        matches = [rule for rule in rules if rule[2] and rule[2].upper() in value]
        return (
            (value, min(matches)[3], min(matches)[1])
            if matches
            else (value, "OTHER", None)
        )

    labelled_df = apply_rule_table(
        make_df(cramped, [(value,) for value in [*texts, None]], "source STRING"),
        "source",
        make_df(
            cramped,
            rules,
            "priority INT, rule_id BIGINT, keyword STRING, group_name STRING",
        ),
        group="source_group",
        rule_id="source_rule",
        max_inline_rules=max_inline_rules,
    )
    assert_same_rows(
        labelled_df.collect(), [*map(find_best_match, texts), (None, None, None)]
    )
