"""Test the tiled Jaccard join against an all-pairs comparison of shingle sets."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from funnelworks.llm import jaccard
from funnelworks.llm.batches import map_groups
from funnelworks.llm.groups import find_connected_components
from funnelworks.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from funnelworks.llm.shingles import ShingleSimilarity, bitmap, fold_bitmap
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import naive
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, words


def generate_near_duplicates(rng):
    """Generate texts near size-band boundaries, with edited copies near the similarity threshold."""
    passage, texts = words(rng, 30), []
    for length, n_copies in ((3, 3), (12, 6), (36, 30), (68, 60), (135, 10), (300, 10)):
        original = words(rng, length)
        for _ in range(n_copies):
            variant = original[: length - rng.randrange(1 + length // 8)]
            for _ in range(rng.randrange(2 + length // 50)):
                variant[rng.randrange(len(variant))] = words(rng, 1)[0]
            texts.append(variant)
    texts += [words(rng, rng.randrange(1, 12)) + passage for _ in range(50)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "two words",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("session", "size", "threshold", "chunk_rows"),
    [
        ("spark", 4, 0.85, 512),
        ("spark", 2, 0.4, 512),
        ("spark", 4, 0.85, 2),
        ("cramped", 5, 0.8, 6),
    ],
)
def test_groups_match_all_pairs_reference(
    request, session, size, threshold, chunk_rows
):
    texts = generate_near_duplicates(Random(size))
    docs = make_documents_df(request.getfixturevalue(session), texts)
    groups = find_near_duplicate_groups(
        docs, size, threshold, chunk_rows=chunk_rows
    ).collect()
    expected = naive.jaccard_groups(enumerate(texts), size, threshold)
    assert sorted(groups) == [(doc_id, *group) for doc_id, group in expected.items()]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_words = [f"s{n}" for n in range(100)]
    long_words = [f"w{n}" for n in range(200_000)]
    texts = [
        short_words,
        short_words[:85],
        short_words[16:],
        long_words,
        long_words[:170_000],
        long_words[30_001:],
    ]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, map(" ".join, texts)), 1, 0.85
    )
    assert [row.component_id for row in sorted(groups.collect())] == [0, 0, 2, 3, 3, 5]


def test_deduplication_preserves_repeated_canonical_rows_null_ids_and_colliding_columns(
    spark,
):
    expected = [
        *[(1, "same text", "x")] * 2,
        (None, "same text", "y"),
        (3, None, ""),
        (4, None, ""),
    ]
    docs = make_df(
        spark,
        [*expected, (2, "Same  text", "z")],
        "doc_id BIGINT, text STRING, id STRING",
    )
    assert_same_rows(drop_near_duplicates(docs).collect(), expected)


def test_tile_size_is_bounded_with_heavily_duplicated_rows_or_ids(
    any_session, monkeypatch
):
    def map_groups_with_size_limit(rows, keys, compute, columns):
        def compute_with_size_check(tile):
            if len(tile) > 40:
                raise OverflowError(f"a tile of {len(tile)} rows")
            return compute(tile)

        return map_groups(rows, keys, compute_with_size_check, columns)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_with_size_limit)
    first, second, third = (" ".join(words(Random(seed), 60)) for seed in range(3))
    duplicates = [*[(2, first)] * 100, (1, f"{first} more")]
    versions = [
        *((4, f"{second} v{version}") for version in range(100)),
        (3, second),
        (4, third),
    ]
    rows = [*duplicates, *versions, (5, f"{third} more"), (6, "on its own")]
    docs = make_df(any_session, rows, "doc_id BIGINT, text STRING")
    groups = find_near_duplicate_groups(docs, chunk_rows=8).select(
        "doc_id", "component_id"
    )
    expected_components = {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6}
    assert_same_rows(
        groups.collect(), [(doc_id, expected_components[doc_id]) for doc_id, _ in rows]
    )


def test_bitmap_filter_prunes_dissimilar_sets_without_false_negatives():
    similarity = ShingleSimilarity(1, Fraction(4, 5))
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**63, size=400).astype(np.uint64)
    shingle_sets = [np.sort(hashes[start : start + 120]) for start in range(0, 200, 2)]
    bitmaps = np.array(
        [
            fold_bitmap(bitmap(shingles, 1024).tobytes(), 256)
            for shingles in shingle_sets
        ]
    )
    sizes = np.full(len(shingle_sets), 120)
    labels = np.arange(len(shingle_sets))
    _, candidates = next(similarity.contenders(7, sizes, bitmaps, labels))
    matches = [
        i
        for i in range(1, len(shingle_sets))
        if similarity.holds(shingle_sets[0], shingle_sets[i])
    ]
    assert matches == [1, 2, 3, 4, 5, 6]
    assert set(matches) <= set(candidates.tolist()) <= set(range(10))


def test_shuffled_chain_and_star_components_are_labeled_by_minimum_id(cramped):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (-1, -2),
    ]
    components = dict(
        find_connected_components(
            make_df(cramped, edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert components == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
        -1: -2,
    }
