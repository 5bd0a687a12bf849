"""Test the graph-based embedding search against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from funnelworks.llm import pruned_graph, vector_cells
from funnelworks.llm.embeddings import GraphSettings, find_embedding_groups
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import naive

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def random_unit_vectors(rng, count, dim=48):
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = random_unit_vectors(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_counts_all_links_for_dense_cluster_and_exact_duplicates(any_session):
    rng = np.random.default_rng(0)
    background = random_unit_vectors(rng, 400)
    center = np.repeat(background[:1], 250, axis=0)
    cluster = np.vstack(
        [rotate_to_cosine(rng, center, 0.99), rotate_to_cosine(rng, center[:150], 0.96)]
    )
    parts = [
        background,
        cluster,
        5 * rotate_to_cosine(rng, background[1:30], 0.995),
        rotate_to_cosine(rng, background[30:60], 0.8999),
    ]
    vectors = list(
        enumerate(rng.permutation(np.vstack([*parts, *[cluster[0]] * 40])).tolist())
    )
    settings = GraphSettings(shard_rows=120)
    groups = find_embedding_groups(
        make_df(any_session, vectors, COLUMNS), settings=settings
    ).collect()
    assert {row[0]: row[1:3] for row in groups} == naive.cosine_groups(vectors)


def test_dense_cluster_shards_are_not_compared_with_each_other(spark):
    rng = np.random.default_rng(3)
    background = random_unit_vectors(rng, 100)
    rows = np.vstack(
        [
            background,
            rotate_to_cosine(rng, np.repeat(background[:1], 3_000, axis=0), 0.99),
        ]
    ).tolist()
    vectors = make_df(spark, list(enumerate(rows)), "id BIGINT, vector ARRAY<DOUBLE>")
    assigned_df = vector_cells.assign_cells(
        vectors, 0.9, overlap=1, shard_rows=100, sample_values=10**6
    )
    single_cell_df = assigned_df.selectExpr("id", "code", "core", "array(0L) AS cells")
    sharded_df = vector_cells.explode_to_shards(
        single_cell_df, vector_cells.cell_shards(single_cell_df, 100)
    )
    tile_counts = sharded_df.selectExpr("size(meets) AS tiles").groupBy("tiles").count()
    assert dict(tile_counts.collect()) == {1: 3_001, 32: 99}


def test_recall_audit_widens_search_when_threshold_pairs_are_missed(spark):
    rng = np.random.default_rng(1)
    background = random_unit_vectors(rng, 600)
    vectors = list(
        enumerate(
            np.vstack([background, rotate_to_cosine(rng, background, 0.9001)]).tolist()
        )
    )
    narrow_settings = GraphSettings(overlap=1, shard_rows=200)
    groups = find_embedding_groups(
        make_df(spark, vectors, COLUMNS), settings=narrow_settings
    ).collect()
    recall = sum(row.n_links for row in groups) / len(vectors)
    assert 0.95 <= recall == pytest.approx(groups[0].audited_recall)
    assert all(
        row.component_id == (row.vec_id % 600 if row.n_links else row.vec_id)
        for row in groups
    )


def test_finds_pairs_outside_audit_sample(spark):
    rng = np.random.default_rng(5)
    background = random_unit_vectors(rng, 2_000)
    # The audit samples the IDs with the lowest hashes, so give those IDs no near-duplicates.
    ids = [row.id for row in spark.range(2_200).orderBy(xxhash64("id")).collect()]
    rows = np.vstack(
        [background, rotate_to_cosine(rng, background[-200:], 0.9001)]
    ).tolist()
    vectors = make_df(spark, list(zip(ids, rows, strict=True)), COLUMNS)
    narrow_settings = GraphSettings(overlap=1, shard_rows=200, audit_rows=500)
    groups = {
        row.vec_id: row
        for row in find_embedding_groups(vectors, settings=narrow_settings).collect()
    }
    recall = sum(groups[vec_id].n_links for vec_id in ids[-400:]) / 400
    assert recall >= 0.95
    assert groups[0].audited_recall == pytest.approx(recall, abs=0.03)
    assert sorted(groups) == sorted(ids)
    assert all(groups[vec_id][1:3] == (0, vec_id) for vec_id in ids[:-400])


def test_large_cluster_does_not_mask_missed_pairs(spark):
    rng = np.random.default_rng(6)
    background = random_unit_vectors(rng, 1_500)
    cluster = rotate_to_cosine(rng, np.repeat(background[-1:], 4_000, axis=0), 0.99)
    rows = np.vstack(
        [rotate_to_cosine(rng, background[:100], 0.9001), background, cluster]
    ).tolist()
    narrow_settings = GraphSettings(overlap=1, shard_rows=400)
    groups = find_embedding_groups(
        make_df(spark, list(enumerate(rows)), COLUMNS), settings=narrow_settings
    )
    link_counts = dict(groups.select("vec_id", "n_links").collect())
    assert sum(link_counts[vec_id] for vec_id in range(200)) / 200 >= 0.95
    assert {link_counts[vec_id] for vec_id in range(1_599, 5_600)} == {4_000}


def test_threshold_pairs_share_a_cell_at_any_table_size():
    rng = np.random.default_rng(7)
    sample = pa.array(random_unit_vectors(rng, 8_000, 64).tolist())
    held_out = random_unit_vectors(rng, 2_000, 64)
    pairs = pa.array(held_out.tolist()), pa.array(
        rotate_to_cosine(rng, held_out, 0.9).tolist()
    )
    for row_count in (2_000, 80_000, 5_000_000):
        no_cores = vector_cells.DenseCores([], 1.0)
        model = vector_cells.build_cell_model(
            sample, 32, no_cores, row_count / 1536, 0.9, 4, 0.975
        )
        assert model.share_meeting(*pairs) >= 0.95


def test_audited_recall_is_null_when_not_measured(spark):
    groups = find_embedding_groups(
        make_df(spark, [(1, [1.0]), (2, [-1.0]), (3, None)], COLUMNS)
    )
    assert dict(groups.dtypes)["audited_recall"] == "double"
    assert [row.audited_recall for row in groups.collect()] == [None] * 3


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e200, 1e200]),
        *[(21, [1e-200, 1e-200])] * 2,
        (None, [1.0, 1.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    vectors = make_df(spark, rows, COLUMNS).selectExpr(
        "*", "'mine' AS n_links", "0 AS id"
    )
    assert_same_rows(
        find_embedding_groups(vectors).drop("audited_recall").collect(),
        [
            *(
                (vec_id, 0, vec_id)
                for vec_id in [*range(len(invalid_vectors)), 22, 23, None]
            ),
            *[(20, 1, 20), (21, 1, 20), (21, 1, 20)],
        ],
    )


def test_links_use_exact_cosine_and_minimum_vector_per_id(spark):
    def vector_at_cosine(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0]),
        (2, vector_at_cosine(0.9 + 1e-12, 1)),
        (3, vector_at_cosine(0.9 - 1e-12, -1)),
    ]
    rows += [(4, [1.0, 0.0]), (4, [-1.0, 0.0]), (4, [2.0, 0.0]), (5, [-3.0, 0.0])]
    groups = find_embedding_groups(make_df(spark, rows, COLUMNS)).drop("audited_recall")
    expected = [(1, 1, 1), (2, 1, 1), (3, 0, 3), *[(4, 1, 4)] * 3, (5, 1, 4)]
    assert_same_rows(groups.collect(), expected)


@pytest.mark.parametrize("length", [2, 64, 1536])
def test_quantization_preserves_cosine_within_search_margin(length):
    rng = np.random.default_rng(4)
    originals = random_unit_vectors(rng, 500, length)
    a, b = (
        vector_cells.dequantize_vectors(
            pa.array(vector_cells.quantize_vectors(vectors))
        )
        for vectors in (originals, rotate_to_cosine(rng, originals, 0.9))
    )
    assert (a * b).sum(axis=1) == pytest.approx(0.9, abs=0.005)


def test_pruning_drops_edges_covered_by_a_closer_neighbor():
    angles = np.array([0.0, 0.1, 0.12, 0.14, -0.2])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    offsets, targets = pruned_graph.build_pruned_edges(points, degree=4, alpha=1.2)
    assert targets[: offsets[1]].tolist() == [1, 4]


def test_range_search_from_medoids_finds_neighbors_of_unindexed_vectors():
    rng = np.random.default_rng(2)
    indexed_vectors = random_unit_vectors(rng, 800)
    all_vectors = np.vstack(
        [indexed_vectors, rotate_to_cosine(rng, indexed_vectors[:200], 0.92)]
    ).astype(np.float32)
    offsets, targets = pruned_graph.build_pruned_edges(
        all_vectors[:800], degree=12, alpha=1.2
    )
    graph = pruned_graph.Graph(
        all_vectors, np.repeat(np.arange(800), np.diff(offsets)), targets
    )
    matches = graph.within_range(
        np.arange(800, 1000), pruned_graph.find_medoids(all_vectors[:800]), 0.9, 8
    )
    assert np.diag(matches).mean() >= 0.9
