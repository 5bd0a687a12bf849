"""Tests for tree-reduction BPE: parity with tiktoken, monoid laws and lossless round trips."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm import bpe
from funnelworks.llm.vocabularies import get_vocabulary_path
from tests.builders import make_df
from tests.llm import naive
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_noisy_texts,
    make_documents_df,
)

# A small alphabet and arbitrary ranks make merges cascade far from a chunk boundary.
letters = st.text("ab", max_size=40).map(str.encode)
encoders = st.lists(
    st.text("ab", min_size=2, max_size=5), unique=True, max_size=25
).map(
    lambda merged: bpe.TreeEncoder(
        {t.encode(): n for n, t in enumerate(["a", "b", *merged])}
    )
)


@pytest.fixture(scope="module")
def ranks():
    return get_vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    path = get_vocabulary_path(name)
    long_word = "".join(Random(0).choices("aeinrst", k=20_000))
    long_texts = [
        long_word,
        " " + "a" * 30_001,
        "=" * 5_000,
        " " * 3_000 + "x",
        "so long " * 50_000,
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_noisy_texts(2, 1_000), *long_texts]
    round_trip_df = bpe.decode(bpe.encode(make_documents_df(spark, texts), path), path)
    encoding = naive.load_tiktoken_encoding(path)
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_sorted(round_trip_df, "token_ids", "decoded") == expected


@settings(max_examples=300, deadline=None, database=None)
@given(encoders, letters, letters, letters)
def test_join_is_associative_and_matches_sequential_merge(
    encoder, first, second, third
):
    a, b, c = map(encoder.reduce, (first, second, third))
    expected = encoder.merge(first + second + third)
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == expected
    )


def test_join_window_expands_to_cover_cascading_merges():
    encoder = bpe.TreeEncoder({b"a": 0, b"aa": 1})
    assert encoder.join((b"a",), (b"aa",) * 50) == (*[b"aa"] * 50, b"a")


def test_custom_split_pattern_allows_merges_across_spaces(ranks):
    texts = ["one of the best", "a  b\nc d"]
    pattern = r"[^\n]+|\n"
    encoded = bpe.TreeEncoder(bpe.read_ranks(ranks), pattern).encode_batch(
        pa.array(texts)
    )
    assert encoded.to_pylist() == naive.load_tiktoken_encoding(
        ranks, pattern
    ).encode_ordinary_batch(texts)


def test_decode_returns_empty_for_null_lists_and_null_for_unknown_ids(spark, ranks):
    rows = list(enumerate([None, [], [64, None], [64, 60_000], [-1], [64, 65]]))
    decoded_df = bpe.decode(
        make_df(spark, rows, "doc_id BIGINT, token_ids ARRAY<INT>"), ranks
    )
    assert collect_sorted(decoded_df, "decoded") == [b"", b"", None, None, None, b"ab"]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, ranks):
    schema = "doc_id BIGINT, text STRING, token_ids STRING, decoded INT"
    docs_df = make_df(spark, [(None, "a", "old", 0)] * 2, schema)
    assert (
        bpe.decode(bpe.encode(docs_df, ranks), ranks).collect()
        == [(None, "a", [64], b"a")] * 2
    )
