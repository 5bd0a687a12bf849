"""Exact token counting without transferring token ids out of the tokenizer.

Texts are split at boundaries that no token spans, so one very long text uses no more memory than
many short ones and repeated pieces are encoded only once. Pieces are encoded in batches of equal
byte size, and only their token counts are kept and summed.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelworks.llm.batches import (
    Columns,
    split_by_bytes,
    sizes_to_offsets,
    cache_per_worker,
    with_computed_columns,
)
from funnelworks.llm.texts import (
    TextPieceCache,
    decoded,
    split_before_words,
    text_or_empty,
)
from funnelworks.operators.frames import derive

TokenLengthsFn = Callable[[list[str]], list[int]]

# A batch's encodings use roughly a hundred times as much memory as its text.
_ENCODER_BATCH_BYTES = 64 * 1024

# Splitting is enabled only if the tokenizer gives the same counts for these texts whole and split.
_PROBE_TEXTS = (
    "It is one of the best, isn't it? In the end we 'll see : 1 000 000 . 5 %",
    "if x:\n\n\n        y()\n\t\tz.\nEnd.\r\nthe\tend",
    " Two  spaces,\ta tab \n and a break\n\nof the line ",
    "ΟΔΟΣ Σ İ straße e ́ naïve 東京 へ ▁ 🙂 a  b",
)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add each text's UTF-8 size as `n_bytes` and its token count as `n_tokens`.

    A `.model` file is loaded with sentencepiece and any other file with tokenizers. No special
    tokens are added, and texts are never truncated or padded. Both counts are 0 for null and empty
    texts, and empty input returns no rows. Each row is counted independently, regardless of its
    other columns. Existing `n_bytes` and `n_tokens` columns are overwritten.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: _load_counter(tokenizer_path)
    )

    def count_tokens(texts: pa.Array) -> Columns:
        return [get_counter().count(texts)]

    text = text_or_empty(text_column)
    with_byte_counts = derive(docs, n_bytes=f"bigint(octet_length({text}))")
    return with_computed_columns(
        with_byte_counts, text, count_tokens, "n_tokens BIGINT"
    )


class TokenCounter:
    """Counts tokens in batches of texts using a single tokenizer."""

    def __init__(
        self, lengths_fn: TokenLengthsFn, special_tokens: tuple[str, ...] = ()
    ):
        self._lengths = lengths_fn
        special_token_probes = (
            f"a {token} b{token} c\n\n{token}\n\nd  {token}" for token in special_tokens
        )
        probes = pa.array([*_PROBE_TEXTS, *special_token_probes])
        # Some tokenizers add a prefix space to every input, which replaces the space at the split.
        for single_spaces_only, strip_prefix in ((False, ""), (True, ""), (True, " ")):
            self._lone_spaces_only = single_spaces_only
            self._later = TextPieceCache(
                lambda pieces, prefix=strip_prefix: self._encode(pieces, prefix)
            )
            if self.count(probes).tolist() == self._encode(probes).to_pylist():
                break
        else:
            self._later = None

    @property
    def cuts_texts(self) -> bool:
        """Whether texts can safely be split at spaces for this tokenizer."""
        return self._later is not None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self.cuts_texts:
            return self._encode(texts).to_numpy()
        pieces, offsets = split_before_words(texts, self._lone_spaces_only)
        is_first_piece = np.isin(np.arange(len(pieces)), offsets)
        counts = np.empty(len(pieces), np.int64)
        counts[is_first_piece] = self._encode(pieces.filter(is_first_piece)).to_numpy()
        counts[~is_first_piece] = self._later(pieces.filter(~is_first_piece)).to_numpy()
        return np.diff(sizes_to_offsets(counts)[offsets])

    def _encode(self, pieces: pa.Array, strip_prefix: str = "") -> pa.Array:
        counts = []
        for batch in filter(len, split_by_bytes(pieces, _ENCODER_BATCH_BYTES)):
            counts += self._lengths(
                [text.removeprefix(strip_prefix) for text in decoded(batch)]
            )
        return pa.array(counts, pa.int32())


def _load_counter(path: str) -> TokenCounter:
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return TokenCounter(
            lambda texts: list(map(len, model.encode(texts, num_threads=1)))
        )

    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return TokenCounter(count_tokens, tuple(token.content for token in added_tokens))
