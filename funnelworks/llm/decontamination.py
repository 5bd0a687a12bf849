"""Detect benchmark contamination in training documents.

All benchmark windows are matched in a single pass using the Wu-Manber algorithm ("A fast
algorithm for multi-pattern searching", 1994), with words as symbols. The search tables are
broadcast, so the corpus is read once and not shuffled.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import identifier
from funnelworks.llm.batches import (
    Columns,
    to_list_array,
    concat_ranges,
    with_computed_columns,
)
from funnelworks.llm.joins import row_key, unique_column_name, join_by_row_key
from funnelworks.llm.texts import split_words, text_or_empty
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.sources.scratch import materialize

# Matches digits, letters and any non-ASCII byte.
WORD_BYTE = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_MATCH_COLUMNS = "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"
_BLOCK_WORDS = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The scan is vectorized across cursors, each covering a segment of this many words.
_SEGMENT_WORDS = 256


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Add or replace the `n_words`, `hit_words` and `item_ids` columns for each document.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the
    whole item if it is shorter. `hit_words` holds the zero-based positions of the document's words
    covered by a matching window. `item_ids` holds the distinct ids of the matching items, as sorted
    strings. Matching ignores ASCII case and punctuation.

    Null and empty texts in either input have no words. An item with a null id contributes to
    `hit_words` but not to `item_ids`. Duplicate items have no effect, and duplicate documents are
    preserved. Texts are never truncated. Empty `docs` yields no rows, and an empty benchmark yields
    no matches.

    A benchmark larger than `shard_bytes` is hash-partitioned into shards of about that size, with
    one pass over the documents per shard, so that no machine holds more than one shard.
    """
    items = project(
        benchmark, item_id="CAST(item_id AS STRING)", text=text_or_empty("text")
    ).distinct()
    item_bytes_expr = "octet_length(text) + coalesce(octet_length(item_id), 0)"
    total_bytes = (
        summarize(items, size=f"coalesce(sum({item_bytes_expr}), 0)").first().size
    )
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    text_expr = text_or_empty(text_column)

    def match_shard(df: DataFrame, input_expr: str, shard: int) -> DataFrame:
        shard_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}"
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(shard_items, window_words)
        )
        return with_computed_columns(
            df, input_expr, lambda texts: index.value.match(texts), _MATCH_COLUMNS
        )

    matches = match_shard(docs, text_expr, 0)
    if num_shards == 1:
        return matches

    key_column = unique_column_name(matches, "_row")
    extra_column = unique_column_name(matches, "_more")
    keyed_docs = project(
        docs, **{key_column: row_key(id_column, text_expr)}, text=text_expr
    )
    shard_matches = (
        match_shard(keyed_docs, "text", shard).drop("text")
        for shard in range(1, num_shards)
    )
    extra_matches = union_by_name(*map(materialize, shard_matches)).filter(
        "size(hit_words) > 0"
    )
    array_columns = ("hit_words", "item_ids")
    agg_exprs = ", ".join(
        f"flatten(collect_set({name})) AS {name}" for name in array_columns
    )
    extra_per_doc = summarize(
        extra_matches, key_column, **{extra_column: f"struct({agg_exprs})"}
    )
    joined = join_by_row_key(
        derive(matches, **{key_column: row_key(id_column, text_expr)}),
        extra_per_doc,
        key_column,
    )
    merge_template = "sort_array(array_union({0}, coalesce({1}.{0}, array())))"
    return derive(
        joined,
        **{name: merge_template.format(name, extra_column) for name in array_columns},
    ).drop(key_column, extra_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that contain any benchmark window and return the rest unchanged."""
    packed = project(
        docs,
        doc="struct(*)",
        doc_id=identifier(id_column),
        text=text_or_empty(text_column),
    )
    matches = with_benchmark_matches(packed, benchmark, window_words)
    return matches.filter("size(hit_words) = 0").select("doc.*")


class BenchmarkIndex:
    """Search index over benchmark items.

    Each window length has its own table, so short items do not slow the search for longer ones.
    """

    def __init__(self, items: pa.Table, window_words: int):
        ids = items["item_id"].combine_chunks()
        self._item_ids = ids.drop_null().unique().sort()
        item_indices = pc.index_in(ids, self._item_ids).fill_null(-1).to_numpy()

        words, offsets = split_words(items["text"].combine_chunks(), WORD_BYTE)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()
        word_counts = np.diff(offsets)
        window_lengths = np.minimum(word_counts, window_words)
        self._tables = []
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            item_rows = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[item_rows] - length + 1
            window_items = np.repeat(item_indices[item_rows], window_counts)
            self._tables.append(
                WuManber(
                    symbols,
                    concat_ranges(offsets[item_rows], window_counts),
                    length,
                    window_items,
                )
            )

    def match(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matched item ids for each text."""
        words, offsets = split_words(texts, WORD_BYTE)
        symbols = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        hit_mask = np.zeros(len(symbols), bool)
        doc_item_pairs = [np.zeros((2, 0), np.int64)]
        for table in self._tables:
            starts, patterns = table.search(symbols)
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            within_doc = starts + table.length <= offsets[doc_indices + 1]
            for step in range(table.length):
                hit_mask[starts[within_doc] + step] = True
            doc_indices, patterns = _distinct_pairs(
                doc_indices[within_doc], patterns[within_doc]
            )
            pattern_items, counts = table.owners_of(patterns)
            doc_item_pairs.append(
                np.stack([np.repeat(doc_indices, counts), pattern_items])[
                    :, pattern_items >= 0
                ]
            )

        doc_indices, item_indices = _distinct_pairs(
            *np.concatenate(doc_item_pairs, axis=1)
        )
        positions = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(positions, offsets)
        return (
            np.diff(offsets),
            to_list_array(
                hit_offsets, positions - np.repeat(offsets[:-1], np.diff(hit_offsets))
            ),
            to_list_array(
                np.searchsorted(doc_indices, np.arange(len(offsets))),
                self._item_ids.take(item_indices),
            ),
        )


class WuManber:
    """Multi-pattern matcher for patterns of a fixed `length` that begin at `starts` in `symbols`."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        length: int,
        item_indices: np.ndarray,
    ):
        self.length = length
        self._symbols = symbols
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._bits = min(24, max(12, (4 * length * len(starts)).bit_length()))

        # Shift table: the largest shift that cannot skip a match, keyed by the last block's hash.
        last_block = length - self._block
        self._shifts = np.full(
            1 << self._bits, last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(last_block + 1):
            self._shifts[self._block_hash(symbols, starts + offset)] = (
                last_block - offset
            )

        keys = self._bucket_keys(symbols, starts)
        order = np.argsort(keys)
        starts = starts[order]
        is_duplicate = self._equal(symbols, starts[1:], starts[:-1])
        unique_indices = np.flatnonzero(np.concatenate([[True], ~is_duplicate]))
        self._keys = keys[order][unique_indices]
        self._starts = starts[unique_indices].astype(np.int32)
        self._owners = item_indices[order]
        self._owner_offsets = np.append(unique_indices, len(starts)).astype(np.int32)

    def search(self, text: np.ndarray) -> Sequence[np.ndarray]:
        """Return the start position and pattern index of every match."""
        candidate_starts = self._scan(text)
        keys = self._bucket_keys(text, candidate_starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(candidate_starts, counts)
        patterns = concat_ranges(bucket_starts, counts)
        is_match = self._equal(text, starts, self._starts[patterns])
        return starts[is_match], patterns[is_match]

    def owners_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened item indices for `patterns` and the count for each pattern."""
        starts = self._owner_offsets[patterns]
        counts = self._owner_offsets[patterns + 1] - starts
        return self._owners[concat_ranges(starts, counts)], counts

    def _scan(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot skip."""
        end = len(text) - self.length + 1
        cursors = np.arange(0, end, _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, end)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hash(text, cursors + self.length - self._block)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_starts)

    def _block_hash(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_windows(text, starts, self._block) >> np.uint64(64 - self._bits)

    def _bucket_keys(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash and sort by prefix hash within each bucket."""
        prefix_length = self.length - self._block
        bucket = self._block_hash(text, starts + prefix_length) << np.uint64(
            64 - self._bits
        )
        return bucket | _hash_windows(text, starts, prefix_length) >> np.uint64(
            self._bits
        )

    def _equal(
        self, text: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for step in range(self.length):
            is_equal &= text[starts + step] == self._symbols[pattern_starts + step]
        return is_equal


def _hash_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for step in range(length):
        hashes = (hashes + text[starts + step].astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs in sorted order. Values must be in [0, 2**31)."""
    return np.divmod(np.unique((first << 32) + second), 1 << 32)
