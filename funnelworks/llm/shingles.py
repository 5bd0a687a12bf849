"""Word shingle sets stored as sorted hash arrays, with bitmap signatures for candidate filtering.

A bitmap has one bit per hash bucket, toggled for each shingle in that bucket. Two bitmaps can differ
only in buckets that contain a shingle unique to one set, so their Hamming distance gives an upper
bound on the overlap (Sandes, Teodoro and Melo, "Bitmap filter", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from funnelworks.llm.batches import sizes_to_offsets, concat_ranges
from funnelworks.llm.texts import split_words

# Any byte except ASCII whitespace.
WORD_BYTE = rb"[^\x20\x09-\x0D]"

# Band b contains the sets of up to 2**b shingles that do not fit in a lower band.
LOWEST_BAND = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BITS = 5


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose `words`-word shingle sets have Jaccard similarity >= `threshold`."""

    words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, longest shingles first.

        Long shingles are the least likely to be shared by chance.
        """
        words, offsets = split_words(texts, WORD_BYTE)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

        # Zero-pad each text so that one shorter than the shingle size still yields one shingle.
        word_counts = np.diff(offsets)
        starts = sizes_to_offsets(word_counts + self.words)
        word_positions = concat_ranges(starts[:-1], word_counts)
        hashes, word_lengths = np.zeros((2, starts[-1] + self.words), np.uint64)
        hashes[word_positions] = word_hashes[encoded.indices.to_numpy()]
        word_lengths[word_positions] = pc.binary_length(words).to_numpy()

        shingles, shingle_lengths = np.zeros((2, starts[-1]), np.uint64)
        for shift in range(self.words):
            shingles += hashes[shift : shift + starts[-1]]
            shingles *= _HASH_MULTIPLIER
            shingle_lengths += word_lengths[shift : shift + starts[-1]]
        length_prefix = ~np.minimum(
            shingle_lengths // 2, 2**_LENGTH_BITS - 1
        ) << np.uint64(64 - _LENGTH_BITS)
        shingles = length_prefix | shingles >> np.uint64(_LENGTH_BITS)
        ends = starts[:-1] + np.maximum(word_counts - self.words + 1, word_counts > 0)
        return [
            _distinct(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def prefix_size(self, size: int) -> int:
        """Return the prefix filter length for a set of `size` shingles.

        Under any common ordering, the prefixes of two similar sets share at least one shingle.
        """
        min_overlap = -(-size * self.threshold.numerator // self.threshold.denominator)
        return size - min_overlap + 1

    def suffices(self, overlap, total_size):
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            total_size - overlap
        )

    def holds(self, smaller: np.ndarray, larger: np.ndarray) -> bool:
        """Check the Jaccard threshold exactly by intersecting two sorted arrays."""
        candidates = larger.take(np.searchsorted(larger, smaller), mode="clip")
        return self.suffices(
            np.count_nonzero(candidates == smaller), len(smaller) + len(larger)
        )

    def contenders(
        self, band: int, sizes: np.ndarray, bitmaps: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set in the band with the later sets that pass the size and bitmap filters.

        `sizes` must be sorted in ascending order. Sets with the same label are not paired, and
        `labels` may be updated during iteration.
        """
        max_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        end_indices = np.searchsorted(sizes, max_sizes[sizes <= 1 << band], "right")
        for i, end in enumerate(end_indices.tolist()):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 : end] != labels[i])
            if len(candidates):
                hamming_dists = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                    1, dtype=np.int64
                )
                total_sizes = sizes[candidates] + sizes[i]
                yield i, candidates[
                    self.suffices((total_sizes - hamming_dists) // 2, total_sizes)
                ]


def get_size_band(size: int) -> int:
    """Return the size band for a set of `size` shingles."""
    return max(LOWEST_BAND, (size - 1).bit_length())


def bitmap(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Build the set's bitmap as 64-bit words. `num_bits` must be a power of two."""
    buckets = (shingles & np.uint64(num_bits - 1)).view(np.int64)
    return np.packbits(
        np.bincount(buckets, minlength=num_bits).astype(np.uint8) & 1
    ).view(np.uint64)


def fold_bitmap(wide_bitmap: bytes, num_bits: int) -> np.ndarray:
    """XOR-fold `wide_bitmap` into the same set's bitmap of `num_bits` bits."""
    return np.bitwise_xor.reduce(
        np.frombuffer(wide_bitmap, np.uint64).reshape(-1, num_bits // 64)
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
