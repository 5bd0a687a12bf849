"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced: each
slot holds one bit per language, so ANDing an n-gram's slots gives a bitmask of the languages that
contain it. Hits are counted per language and text and corrected for each filter's false positive
rate. The language with the highest score is the prediction.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import identifier, literal, literals
from funnelworks.llm.batches import (
    Columns,
    split_by_bytes,
    map_partitions,
    sizes_to_offsets,
    with_computed_columns,
)
from funnelworks.llm.texts import decoded, text_or_empty
from funnelworks.operators.frames import derive, project, summarize
from funnelworks.sources.scratch import materialize

UNDETERMINED = "und"

# Each filter has 2**20 slots, so a model uses 1 MB per eight languages, up to 64 MB.
MAX_LANGUAGES = 512
_SLOT_BITS = 20
_SLOT_MASK = (1 << _SLOT_BITS) - 1

# Bit offsets of the hash fields used as an n-gram's slot indices.
_PROBE_SHIFTS = (4, 24, 44)

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_SCORING_BATCH_BYTES = 64 * 1024
_TRAINING_BATCH_BYTES = 1024**2


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for `languages` (most frequent first), packed eight per row of `slots`."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language and the fraction of its n-grams that match it."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        code_points, text_mask, offsets = _encode_letters(texts, max(self.orders))

        def count_set_bits(bits: np.ndarray) -> np.ndarray:
            word_popcounts = np.bitwise_count(np.packbits(bits).view(np.uint64))
            return np.add.reduceat(word_popcounts, offsets // 64, dtype=np.int64)

        hits = np.zeros((len(texts), len(self.languages)))
        for hashes in _hash_ngrams(code_points, self.orders):
            masks = text_mask * np.uint8(0xFF)
            for shift in _PROBE_SHIFTS:
                masks = masks & self.slots.take(hashes >> shift & _SLOT_MASK, axis=1)
            for lang_idx in range(len(self.languages)):
                hits[:, lang_idx] += count_set_bits(
                    masks[lang_idx // 8] & 1 << lang_idx % 8
                )

        ngram_counts = len(self.orders) * count_set_bits(text_mask)
        hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        best_idx = np.where(
            ngram_counts > 0, scores.clip(0, 1).argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(best_idx), scores.max(
            axis=1
        ).clip(0, 1)


def fit_language_model(
    labeled_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 5_000,
    orders: Sequence[int] = (1, 3, 5),
    min_rate: float = 1e-6,
    min_peak_ratio: float = 0.25,
) -> LanguageModel:
    """Fit a model on a sample of up to roughly `texts_per_language` distinct texts per language.

    Sampling is by text hash, so it is deterministic. Duplicate texts count once, including when
    computing the sampling rate. Rows with a null language are ignored.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_rate` and at least `min_peak_ratio` times its highest relative frequency in any language.
    This excludes n-grams from foreign-language quotations.
    """
    examples_df = project(
        labeled_df,
        name=f"CAST({identifier(language_column)} AS STRING)",
        text=text_or_empty(text_column),
    ).filter("name IS NOT NULL")
    stats_df = summarize(
        examples_df, "name", rows="count(*)", texts="count(DISTINCT xxhash64(text))"
    )
    stats = {row.name: row for row in stats_df.limit(MAX_LANGUAGES + 1).collect()}
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} names more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(stats, key=lambda name: (-stats[name].rows, name)))
    slots = np.zeros((-(-len(languages) // 8), 1 << _SLOT_BITS), np.uint8)

    if languages:
        position_expr = f"array_position(array({literals(languages)}), name)"
        indexed_df = project(examples_df, "text", language=f"int({position_expr}) - 1")
        count_expr = (
            f"array({literals(stats[name].texts for name in languages)})[language]"
        )
        sample_df = indexed_df.filter(
            f"pmod(xxhash64(text), {count_expr}) < {texts_per_language}"
        ).distinct()
        counts_df = materialize(_count_ngrams(sample_df, orders))
        slot_table = _build_filter_slots(
            counts_df, len(languages), min_rate, min_peak_ratio
        ).toArrow()
        slots[slot_table["plane"].to_numpy(), slot_table["slot"].to_numpy()] = (
            slot_table["mask"].to_numpy()
        )

    fill_ratios = [np.mean(slots[i // 8] >> i % 8 & 1) for i in range(len(languages))]
    return LanguageModel(
        languages, tuple(orders), slots, np.array(fill_ratios) ** len(_PROBE_SHIFTS)
    )


def with_language(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` from 0 to 1, using the full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the language with more training examples. Empty input returns no rows.
    Rows are scored independently, and other columns do not affect the prediction. Existing
    `lang_pred` and `score` columns are overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        return broadcast_model.value.predict(texts)

    output_schema = "lang_pred STRING, score DOUBLE"
    return with_computed_columns(
        docs_df,
        text_or_empty(text_column),
        predict,
        output_schema,
        _SCORING_BATCH_BYTES,
    )


def keep_known_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the documents scoring at least `min_score` for a language in the model.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs_df.filter(rf"{text_or_empty(text_column)} RLIKE r'\p{{L}}'")
    predictions_df = with_language(
        project(docs_df, doc="struct(*)", text=text_or_empty(text_column)), model
    )
    is_known_language = (
        f"lang_pred <> {literal(UNDETERMINED)} AND score >= {literal(min_score)}"
    )
    return predictions_df.filter(is_known_language).select("doc.*")


def _count_ngrams(sample_df: DataFrame, orders: Sequence[int]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for lang_idx in batch["language"].unique().to_pylist():
                language_texts = batch["text"].filter(
                    pc.equal(batch["language"], lang_idx)
                )
                for texts in split_by_bytes(language_texts, _TRAINING_BATCH_BYTES):
                    code_points, text_mask, _ = _encode_letters(texts, max(orders))
                    for hashes in _hash_ngrams(code_points, orders):
                        ngrams, counts = np.unique(
                            hashes[text_mask], return_counts=True
                        )
                        yield np.full(len(ngrams), lang_idx), ngrams, counts

    partial_counts_df = map_partitions(
        sample_df, count_partition, "language INT, gram BIGINT, uses BIGINT"
    )
    return summarize(partial_counts_df, "language", "gram", uses="sum(uses)")


def _build_filter_slots(
    counts_df: DataFrame, num_languages: int, min_rate: float, min_peak_ratio: float
) -> DataFrame:
    """Return one row per non-zero filter byte, so the row count is bounded by the model size."""
    totals = dict(summarize(counts_df, "language", uses="sum(uses)").collect())
    total_expr = (
        f"array({literals(totals.get(i, 1) for i in range(num_languages))})[language]"
    )
    rates_df = derive(
        derive(counts_df, rate=f"uses / {total_expr}"),
        peak="max(rate) OVER (PARTITION BY gram)",
    )
    frequent_df = rates_df.filter(
        f"rate >= greatest({literal(min_rate)}, {literal(min_peak_ratio)} * peak)"
    )
    probes = ", ".join(
        f"shiftright(gram, {shift}) & {_SLOT_MASK}" for shift in _PROBE_SHIFTS
    )
    return summarize(
        project(frequent_df, "language", slot=f"explode(array({probes}))"),
        "language DIV 8 AS plane",
        "slot",
        mask="bit_or(shiftleft(1, language % 8))",
    )


def _encode_letters(
    texts: pa.Array, min_padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as one padded code point array, with a non-padding mask and segment offsets.

    Letters are lowercased and each word ends with a single 0. Each text is left-padded with at
    least `min_padding` zeros, so n-grams never span texts and segments align to 64-bit words.
    """
    terminated = [f"{text} " for text in decoded(texts)]
    code_points = _build_lowercase_table().take(
        np.frombuffer("".join(terminated).encode("utf-32-le"), np.uint32)
    )
    keep_mask = code_points != 0
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    sizes = np.add.reduceat(
        keep_mask, sizes_to_offsets(list(map(len, terminated)))[:-1], dtype=np.int64
    )
    padded_sizes = -(-(sizes + min_padding) // 64) * 64
    text_mask = np.repeat(
        [False, True] * len(terminated),
        np.column_stack([padded_sizes - sizes, sizes]).ravel(),
    )
    encoded = np.zeros(len(text_mask), np.int64)
    encoded[text_mask] = code_points[keep_mask]
    return encoded, text_mask, sizes_to_offsets(padded_sizes)[:-1]


def _hash_ngrams(
    code_points: np.ndarray, orders: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one array per n-gram order with the hash of the n-gram ending at each position."""
    hashes = np.ones(len(code_points), np.int64)
    for lag in range(max(orders)):
        hashes[lag:] += code_points[: len(code_points) - lag]
        hashes *= _HASH_MULTIPLIER
        if lag + 1 in orders:
            yield hashes ^ (hashes >> 32 & 0xFFFFFFFF)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    code_points = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table
