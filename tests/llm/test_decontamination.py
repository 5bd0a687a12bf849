"""Test the multi-pattern benchmark search against a brute-force n-gram comparison."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import naive
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_sorted,
    make_documents_df,
    words,
)

MATCH_COLUMNS = ("n_words", "hit_words", "item_ids")
short_text_lists = st.lists(st.text("aB  ,é", max_size=30), max_size=6)


@settings(max_examples=300, deadline=None, database=None)
@given(short_text_lists, short_text_lists, st.integers(1, 6))
def test_index_matches_brute_force_search(texts, items, ngram_size):
    ids = [str(i) for i in range(len(items))]
    table = pa.table(
        {"item_id": pa.array(ids, pa.string()), "text": pa.array(items, pa.string())}
    )
    counts, hits, matched_ids = BenchmarkIndex(table, ngram_size).match(
        pa.array(texts, pa.string())
    )
    matches = list(
        zip(counts.tolist(), hits.to_pylist(), matched_ids.to_pylist(), strict=True)
    )
    assert matches == naive.benchmark_matches(
        texts, zip(ids, items, strict=True), ngram_size
    )


@pytest.mark.parametrize(
    "shard_bytes", [10**6, 150], ids=["one shard", "several shards"]
)
def test_detects_benchmark_passages_and_ignores_near_misses(cramped, shard_bytes):
    rng = Random(3)
    long_item = words(rng, 25)
    other_item = words(rng, 12)
    items = [
        (10, long_item),
        (9, long_item[5:16]),
        (9, long_item[5:16]),
        (2, ["Short", "ITEM"]),
        (None, other_item),
    ]
    items = [
        *((item_id, " ".join(item)) for item_id, item in items),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        "before " + ", ".join(long_item[5:15]).upper() + " after",
        " ".join(long_item[:9]),
        " ".join(long_item[9:18]),
        " ".join([*words(rng, 100_000), *long_item[-10:]]),
        "a short-item and a shorter item, " + " ".join(other_item),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = make_df(cramped, items, SCHEMAS["benchmark"])
    matches = with_benchmark_matches(
        make_documents_df(cramped, texts), benchmark, shard_bytes=shard_bytes
    )
    actual = collect_sorted(matches, *MATCH_COLUMNS)
    assert actual == naive.benchmark_matches(texts, items)
    assert actual[:3] == [
        (12, list(range(1, 11)), ["10", "9"]),
        (9, [], []),
        (9, [], []),
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (None, "clean", "mine", 1),
        *[(1, "also clean", None, 2)] * 2,
        (1, "the leak", "", 3),
    ]
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING, hit_words STRING, doc INT")
    benchmark = make_df(spark, [(1, "The leak")], SCHEMAS["benchmark"])
    assert_same_rows(drop_contaminated(docs, benchmark).collect(), rows[:3])
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)).collect(), rows)
    matches = with_benchmark_matches(docs, benchmark, shard_bytes=4)
    assert sorted(row.hit_words for row in matches.collect()) == [[], [], [], [0, 1]]
