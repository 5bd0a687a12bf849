"""Test token counts against reference tokenizers applied to unsplit texts."""

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelworks.llm.batches import split_by_bytes
from funnelworks.llm.texts import TextPieceCache
from funnelworks.llm.token_counts import TokenCounter, with_token_counts
from funnelworks.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, get_vocabulary_path
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_noisy_texts,
    make_documents_df,
)


def count_reference_tokens(path, texts):
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_full_text_tokenization(spark, name):
    path = get_vocabulary_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(1, 2_000),
        "some long text, " * 20_000,
        "unbroken" * 2_000,
    ]
    coalesced_texts = [text or "" for text in texts]
    counts = collect_sorted(
        with_token_counts(make_documents_df(spark, texts), path), "n_bytes", "n_tokens"
    )
    assert counts == list(
        zip(
            map(len, map(str.encode, coalesced_texts)),
            count_reference_tokens(path, coalesced_texts),
        )
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(None, "one two", "old", 1)] * 2
    docs = make_df(
        spark, rows, "doc_id BIGINT, `the text` STRING, n_tokens STRING, _computed INT"
    )
    counts_df = with_token_counts(
        docs, get_vocabulary_path("word_bpe_49k.json"), "the text"
    )
    assert counts_df.collect() == [(None, "one two", 2, 1, 7)] * 2


def test_invalid_utf8_is_counted_as_replacement_character(spark):
    docs = spark.sql("SELECT CAST(X'6120FF' AS STRING) AS text")
    path = get_vocabulary_path("byte_bpe_50k.json")
    row = with_token_counts(docs, path).select("n_tokens").first()
    assert list(row) == count_reference_tokens(path, ["a \ufffd"])


def test_texts_are_not_split_when_tokens_span_spaces():
    counter = TokenCounter(lambda texts: [len(text) // 7 for text in texts])
    assert not counter.cuts_texts
    assert counter.count(pa.array(["a b c d e f g h"])).tolist() == [2]


def test_batches_are_balanced_by_bytes_not_row_count():
    texts = pa.array(["x" * 99] * 10 + ["x" * 9] * 100)
    assert [len(batch) for batch in split_by_bytes(texts, 500)] == [5, 5, 50, 50]


def test_caches_only_most_frequent_pieces():
    calls = []

    def compute_lengths(pieces):
        calls.append(pieces.to_pylist())
        return pa.array(map(len, calls[-1]), pa.int32())

    cache = TextPieceCache(compute_lengths, capacity=1)
    for _ in range(2):
        assert cache(pa.array([b"a", b"bb", b"bb"], pa.large_binary())).to_pylist() == [
            1,
            2,
            2,
        ]
    assert calls[1:] == [[b"a", b"bb"], [b"a"]]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        get_vocabulary_path("any.json")
