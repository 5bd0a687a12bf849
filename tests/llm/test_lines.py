"""Test cross-site boilerplate removal against exact distinct site counts."""

from random import Random

import pytest

from funnelworks.llm.lines import remove_boilerplate_lines
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted

COLUMNS = "doc_id BIGINT, text STRING, source STRING"


def test_removes_lines_by_distinct_site_count_not_frequency(any_session):
    rows = [
        (0, "first\nAccept cookies\n\nour slogan", "a"),
        (1, " Accept cookies\r\n\nour slogan\nAccept cookies", "b"),
        (2, "Accept cookies", "c"),
        (3, "accept cookies\n\nAccept cookies\nour slogan", None),
        *((doc_id, "our slogan", "a") for doc_id in range(4, 60)),
    ]
    cleaned = remove_boilerplate_lines(make_df(any_session, rows, COLUMNS), min_sites=3)
    assert collect_sorted(cleaned, "text", "n_lines", "n_removed") == [
        ("first\n\nour slogan", 4, 1),
        ("\nour slogan", 4, 2),
        ("", 1, 1),
        ("accept cookies\n\nour slogan", 4, 1),
        *[("our slogan", 1, 0)] * 56,
    ]


@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_site_threshold_is_exact_with_low_precision_sketch(spark, sketch_bits):
    rng = Random(0)
    site_counts = [3, 50, *range(190, 211), 390]
    sites_by_count = {
        count: set(rng.sample(range(400), count)) for count in site_counts
    }

    def make_text(site, limit):
        return "\n".join(
            f"on {n} sites"
            for n in site_counts
            if site in sites_by_count[n] and n < limit
        )

    docs = make_df(
        spark,
        [(site, make_text(site, 999), f"s{site}") for site in range(400)],
        COLUMNS,
    )
    cleaned = remove_boilerplate_lines(docs, min_sites=200, sketch_bits=sketch_bits)
    assert collect_sorted(cleaned, "text") == [
        make_text(site, 200) for site in range(400)
    ]


def test_removes_only_boilerplate_from_edge_case_and_long_texts(spark):
    unique_lines = [f"line {i}" for i in range(40_000)]
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "\nad\n".join(unique_lines)])
    ]
    cleaned = remove_boilerplate_lines(
        make_df(spark, [*rows, (99, "ad", "b")], COLUMNS), min_sites=2
    )
    assert collect_sorted(cleaned, "text") == [
        *EDGE_CASE_TEXTS,
        "\n".join(unique_lines),
        "",
    ]


def test_keep_first_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "wire\nx", "a"),
        (1, "wire", "b"),
        *[(2, "y\nwire", "c")] * 2,
        (2, "z\nw", "c"),
    ]
    docs = make_df(spark, rows, COLUMNS).selectExpr(
        "*", "'old' AS n_removed", "7 AS _cuts"
    )
    assert_same_rows(
        remove_boilerplate_lines(docs, min_sites=3, keep_first=True).collect(),
        [
            (None, "x", "a", 1, 7, 2),
            (1, "wire", "b", 0, 7, 1),
            *[(2, "y", "c", 1, 7, 2)] * 2,
            (2, "z\nw", "c", 0, 7, 2),
        ],
    )
