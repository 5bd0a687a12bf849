"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: `join` combines the encodings of two byte strings into the encoding of
their concatenation. A word is therefore encoded by encoding its halves and joining them.

`join` relies on one invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair, encoded in isolation, yields the same two tokens. (The first merge to cross a token
boundary would also occur for that pair in isolation.) So if re-encoding a window around the join
boundary preserves its first and last token, every adjacent pair in the result is valid, and nothing
outside the window can change. Otherwise, the window is doubled on the side that changed.
"""

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.sqltext import identifier
from funnelworks.llm.batches import (
    Columns,
    to_list_array,
    split_by_bytes,
    sizes_to_offsets,
    cache_per_worker,
    concat_ranges,
    with_computed_columns,
)
from funnelworks.llm.texts import (
    TextPieceCache,
    decoded,
    split_before_words,
    text_or_empty,
)

Tokens = tuple[bytes, ...]

# Pre-tokenization pattern. Matches are encoded separately and never span a `split_before_words` split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 4
_MAX_CACHE_KEY_BYTES = 16
_MAX_CACHE_ENTRIES = 50_000
_ENCODER_BATCH_BYTES = 2 * 1024**2
_PYTHON_BATCH_BYTES = 256 * 1024
_DECODER_BATCH_BYTES = 1024**2
_DECODER_FAN_IN = 16


def encode(
    docs_df: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode each text as `token_ids` using a `.tiktoken` ranks file, without special tokens.

    Each match of `pattern` is encoded separately. Null and empty texts produce no ids. Texts are
    never truncated, and an empty input produces no rows. Rows are encoded independently,
    regardless of their other columns. An existing `token_ids` column is replaced.
    """
    get_encoder = _make_encoder_loader(docs_df.sparkSession, ranks_path, pattern)

    def encode_texts(texts: pa.Array) -> Columns:
        return [get_encoder().encode_batch(texts)]

    output_ddl = "token_ids ARRAY<INT>"
    return with_computed_columns(
        docs_df,
        text_or_empty(text_column),
        encode_texts,
        output_ddl,
        _ENCODER_BATCH_BYTES,
    )


def decode(
    docs_df: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids to bytes, adding or replacing the `decoded` column.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    get_vocabulary = _vocabulary(docs_df.sparkSession, ranks_path)

    def decode_ids(ids: pa.Array) -> Columns:
        return [_decode_batch(ids, *get_vocabulary())]

    ids = f"coalesce(CAST({identifier(ids_column)} AS ARRAY<INT>), array())"
    return with_computed_columns(
        docs_df, ids, decode_ids, "decoded BINARY", _DECODER_BATCH_BYTES
    )


def round_trip(
    docs_df: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF to avoid a second transfer to Python."""
    get_encoder = _make_encoder_loader(docs_df.sparkSession, ranks_path, SPLIT_PATTERN)
    get_vocabulary = _vocabulary(docs_df.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = get_encoder().encode_batch(texts)
        chunks = split_by_bytes(ids, _DECODER_BATCH_BYTES)
        return ids, pa.concat_arrays(
            [_decode_batch(chunk, *get_vocabulary()) for chunk in chunks]
        )

    output_ddl = "token_ids ARRAY<INT>, decoded BINARY"
    return with_computed_columns(
        docs_df,
        text_or_empty(text_column),
        encode_and_decode,
        output_ddl,
        _ENCODER_BATCH_BYTES,
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Ranks are also the token ids."""
    with open(path, "rb") as lines:
        entries = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class TreeEncoder:
    """BPE encoder for one rank table. Caches short subtrees and windows, which recur often."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._words = regex.compile(pattern).findall
        self._reduce_short = lru_cache(_MAX_CACHE_ENTRIES)(self.reduce)
        self._merge_short = lru_cache(_MAX_CACHE_ENTRIES)(self.merge)
        self._pieces = (
            TextPieceCache(self._encode_each) if pattern == SPLIT_PATTERN else None
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Word encodings are concatenated without merging."""
        if self._pieces is None:
            return self._encode_each(texts)
        pieces, offsets = split_before_words(texts)
        ids = self._pieces(pieces)
        return to_list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a single text."""
        ranks, ids = self._ranks, []
        for word in map(str.encode, self._words(text)):
            ids += [
                ranks[token]
                for token in ((word,) if word in ranks else self.reduce(word))
            ]
        return ids

    def reduce(self, data: bytes) -> Tokens:
        """Encode `data` by recursively encoding its halves and joining the results."""
        if len(data) <= _LEAF_BYTES:
            return self._merge_short(data)
        # Splitting at a power of two keeps tokens aligned in long runs of a repeated byte.
        middle = 1 << (len(data) - 1).bit_length() - 1
        encode_half = (
            self._reduce_short if middle <= _MAX_CACHE_KEY_BYTES else self.reduce
        )
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not (left and right):
            return left or right
        lookbehind = lookahead = 1
        while True:
            window = left[-lookbehind:] + right[:lookahead]
            data = b"".join(window)
            reencoded = (
                self._merge_short(data)
                if len(data) <= _MAX_CACHE_KEY_BYTES
                else self.merge(data)
            )
            left_stable = lookbehind >= len(left) or reencoded[0] == window[0]
            right_stable = lookahead >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-lookbehind] + reencoded + right[lookahead:]
            lookbehind *= 1 if left_stable else 2
            lookahead *= 1 if right_stable else 2

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE: repeatedly merge the lowest-rank adjacent pair, leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        # Per byte offset: the end of the token starting there (or 0) and the previous token's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, boundary, end = heapq.heappop(merge_heap)
            if ends[start] != boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, ends[end]))
        return tuple([data[start:end] for start, end in enumerate(ends) if end])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        batches = map(decoded, split_by_bytes(texts, _PYTHON_BATCH_BYTES))
        id_list_type = pa.list_(pa.int32())
        return pa.concat_arrays(
            [pa.array(map(self.encode, batch), id_list_type) for batch in batches]
        )


def _decode_batch(
    id_lists: pa.Array, known_ids: pa.Array, tokens: pa.Array
) -> pa.Array:
    """Decode all lists together, concatenating adjacent nodes one tree level at a time."""
    nodes = tokens.take(pc.index_in(id_lists.flatten(), known_ids))
    node_counts = pc.list_value_length(id_lists).to_numpy()
    while (node_counts != 1).any():
        parent_counts = np.maximum(1, -(-node_counts // _DECODER_FAN_IN))
        relative_offsets = (
            concat_ranges(np.zeros_like(parent_counts), parent_counts) * _DECODER_FAN_IN
        )
        child_offsets = (
            np.repeat(sizes_to_offsets(node_counts)[:-1], parent_counts)
            + relative_offsets
        )
        nodes = pc.binary_join(
            to_list_array(np.append(child_offsets, len(nodes)), nodes), b""
        )
        node_counts = parent_counts
    return nodes


def _make_encoder_loader(
    spark: SparkSession, ranks_path: str, pattern: str
) -> Callable[[], TreeEncoder]:
    return cache_per_worker(spark, lambda: TreeEncoder(read_ranks(ranks_path), pattern))


def _vocabulary(
    spark: SparkSession, ranks_path: str
) -> Callable[[], tuple[pa.Array, pa.Array]]:
    def load_vocabulary() -> tuple[pa.Array, pa.Array]:
        ranks = read_ranks(ranks_path)
        return pa.array(ranks.values(), pa.int32()), pa.array(ranks.keys(), pa.binary())

    return cache_per_worker(spark, load_vocabulary)
