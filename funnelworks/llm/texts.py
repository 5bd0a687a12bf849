"""Vectorized splitting of text batches into words or pieces, without per-element Python objects."""

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.functions.sqltext import identifier, literal
from funnelworks.llm.batches import sizes_to_offsets

_SPACE = ord(" ")

# UTF-8 lead bytes of all non-ASCII whitespace and of the SentencePiece word marker U+2581.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORD_MARK_LAST_BYTE = 0x81


def text_or_empty(column: str) -> str:
    """Return SQL that casts a column to string and replaces null with an empty string."""
    return f"coalesce(CAST({identifier(column)} AS STRING), '')"


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases A-Z in `text` and leaves all other characters unchanged."""
    upper = literal(string.ascii_uppercase)
    lower = literal(string.ascii_lowercase)
    return f"translate({text}, {upper}, {lower})"


def decoded(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return [
        text.decode("utf-8", "replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def split_words(
    texts: pa.Array, word_byte_pattern: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and each text's offset into it.

    A word is a maximal run of bytes that match the character class `word_byte_pattern`.
    """
    data, text_starts = _get_bytes_and_offsets(texts)
    lowercased = data.tobytes().lower()
    lookup_table = bytes(
        bool(re.fullmatch(word_byte_pattern, bytes([byte]))) for byte in range(256)
    )
    in_word = np.frombuffer(lowercased.translate(lookup_table), bool)
    after_delimiter = np.concatenate([[True], ~in_word])
    after_delimiter[text_starts] = True
    is_start = after_delimiter[:-1] & in_word
    word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
    words = _to_binary_array(word_bytes, np.flatnonzero(is_start[in_word]))
    return words, np.searchsorted(np.flatnonzero(is_start), text_starts)


def split_before_words(
    texts: pa.Array, single_spaces_only: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space, tab or newline that precedes a word.

    Return the pieces and each text's offset into them. The split is lossless. Common tokenizers
    never produce a token that spans such a boundary, at least where a single space separates two
    words.
    """
    data, text_starts = _get_bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    candidates = 1 + np.flatnonzero(data[1:-1] <= _SPACE)
    prev_byte = data[candidates - 1]
    delimiter = data[candidates]
    next_byte = data[candidates + 1]
    if single_spaces_only:
        can_split = (
            (delimiter == _SPACE)
            & (prev_byte > _SPACE)
            & (prev_byte != _WORD_MARK_LAST_BYTE)
        )
    else:
        can_split = np.isin(delimiter, list(b" \t\n"))
    precedes_word = (
        (next_byte > _SPACE)
        & ~np.isin(next_byte, _SPACE_LEAD_BYTES)
        & ~is_start[candidates + 1]
    )
    is_start[candidates[can_split & precedes_word]] = True
    starts = np.flatnonzero(is_start[:-1])
    return _to_binary_array(data, starts), np.searchsorted(starts, text_starts)


class TextPieceCache:
    """Applies a batch function to text pieces and caches the results for the most frequent ones."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = 400_000,
        longest: int = 32,
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest = longest
        self._pieces = pa.array([], pa.large_binary())
        self._results = compute(self._pieces)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        num_cached = len(self._pieces)
        # Dictionary codes are assigned in order of appearance, so cached pieces keep their indices.
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        distinct_pieces = encoded.dictionary
        codes = encoded.indices[num_cached:]
        results = pa.concat_arrays(
            [self._results, self._compute(distinct_pieces[num_cached:])]
        )

        frequencies = np.bincount(codes.to_numpy(), minlength=len(distinct_pieces))
        frequencies[:num_cached] += self._uses
        keep_indices = np.flatnonzero(
            pc.binary_length(distinct_pieces).to_numpy() <= self._longest
        )
        keep_indices = keep_indices[
            np.argsort(-frequencies[keep_indices], kind="stable")[: self._capacity]
        ]
        self._pieces, self._results = distinct_pieces.take(keep_indices), results.take(
            keep_indices
        )
        self._uses = frequencies[keep_indices]
        return results.take(codes)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    if not starts[-1]:
        return np.zeros(0, np.uint8), starts
    _, offsets, data = texts.buffers()
    base_offset = np.frombuffer(offsets, np.int64, texts.offset + 1)[-1]
    return np.frombuffer(data, np.uint8, starts[-1], base_offset), starts


def _to_binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
