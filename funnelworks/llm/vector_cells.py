"""Partition vectors into overlapping cells, and split cells into shards that fit in one task.

A cell is a pair of centroids, one for each half of the vector, so the model size grows only with
the square root of the cell count. More cells separate more similar pairs, so the number of cells
per vector is tuned by measuring recall on pairs at the similarity threshold.

A large cluster of near-duplicates would require comparing every pair of its shards. It is assigned
a dense core instead: a ball whose radius is half the threshold angle. By the triangle inequality,
all members of a core match each other, so they get dedicated shards that are never compared with
one another.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from funnelworks.llm.batches import (
    Columns,
    to_list_array,
    sizes_to_offsets,
    with_computed_columns,
)
from funnelworks.llm.joins import lookup_join
from funnelworks.llm.pruned_graph import top_k_indices, score_centers, k_means
from funnelworks.operators.frames import derive, project, summarize

NO_CORE = 0

_CORE_SAMPLE_ROWS = 2_048
_MIN_CORE_SAMPLE_HITS = 4
_ROUTING_BATCH_BYTES = 512 * 1024
_MAX_ROUTING_ELEMENTS = 1 << 21
_RECALL_SAMPLE_PAIRS = 4_096

# Above this overlap, cells grow in size rather than number, so recall eventually reaches 100%.
_MAX_OVERLAP = 32

# Synthetic neighbors sit this far above the threshold so that rounding cannot break the match.
_NEIGHBOR_MARGIN = 1e-6


@dataclass(frozen=True)
class DenseCores:
    """Dense core centroids and the minimum cosine similarity required for membership."""

    centers: list[np.ndarray]
    cosine: float

    def numbers(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's 1-based core id, or `NO_CORE` if it is outside all cores."""
        core_ids = np.full(len(vectors), NO_CORE)
        for indices, unit_vectors in (
            normalize_by_dimension(vectors) if self.centers else ()
        ):
            for core_id, centroid in enumerate(self.centers, start=1):
                if len(centroid) == unit_vectors.shape[1]:
                    in_core = (unit_vectors @ centroid >= self.cosine) & (
                        core_ids[indices] == NO_CORE
                    )
                    core_ids[indices[in_core]] = core_id
        return core_ids


@dataclass(frozen=True)
class CellModel:
    """Centroids for both subvectors, the dense cores, and the number of cells per vector."""

    centers: list[np.ndarray]
    cores: DenseCores
    overlap: int

    def place(self, vectors: pa.Array) -> Columns:
        """Return each vector's `overlap` nearest cells, 1-based core id and quantized code."""
        cells = self.cells(vectors)
        codes = np.empty(len(vectors), object)
        for indices, unit_vectors in normalize_by_dimension(vectors):
            codes[indices] = np.array(quantize_vectors(unit_vectors), object)
        offsets = np.arange(0, cells.size + 1, cells.shape[1])
        return to_list_array(offsets, cells.ravel()), self.cores.numbers(vectors), codes

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return a matrix with one row of `overlap` cell ids per vector."""
        num_candidates = math.prod(
            min(self.overlap, len(centroids)) for centroids in self.centers
        )
        batch_size = max(1, _MAX_ROUTING_ELEMENTS // num_candidates)
        starts = range(0, len(vectors), batch_size)
        return np.vstack(
            [self._nearest(vectors[start : start + batch_size]) for start in starts]
        )

    def share_meeting(self, vectors: pa.Array, neighbors: pa.Array) -> float:
        """Return the recall: the fraction of vectors that share a cell with their neighbor."""
        pair_cells = np.sort(
            np.hstack([self.cells(vectors), self.cells(neighbors)]), axis=1
        )
        return (pair_cells[:, 1:] == pair_cells[:, :-1]).any(axis=1).mean()

    def _nearest(self, vectors: pa.Array) -> np.ndarray:
        num_rows = len(vectors)
        subvector_dim = self.centers[0].shape[1]
        cells = np.zeros((num_rows, 1), np.int64)
        cell_scores = np.zeros((num_rows, 1))
        for points, centroids in zip(
            _split_subvectors(vectors, subvector_dim), self.centers, strict=True
        ):
            scores = score_centers(points, centroids)
            nearest = top_k_indices(scores, self.overlap)
            scores = np.take_along_axis(scores, nearest, 1)
            cells = (cells[:, :, None] * len(centroids) + nearest[:, None, :]).reshape(
                num_rows, -1
            )
            cell_scores = (cell_scores[:, :, None] + scores[:, None, :]).reshape(
                num_rows, -1
            )
        return np.take_along_axis(cells, top_k_indices(cell_scores, self.overlap), 1)


def fit_cell_model(
    vectors: DataFrame,
    threshold: float,
    overlap: int,
    shard_rows: int,
    sample_values: int,
    min_meeting: float = 0.0,
) -> CellModel:
    """Run `build_cell_model` on a sample of at most `sample_values` vector components.

    The sample excludes dense cores. Centroids inside a core would spread its members over more
    cells than a nearby vector can be assigned to.
    """
    num_rows, max_dim = summarize(
        vectors, size="count(*)", longest="max(size(vector))"
    ).first()
    subvector_dim = math.ceil((max_dim or 1) / 2)
    sample_size = max(1, sample_values // (2 * subvector_dim))
    initial_sample = sample_vectors(vectors, min(sample_size, _CORE_SAMPLE_ROWS))[
        "vector"
    ].combine_chunks()
    cores = DenseCores(
        list(
            _find_core_centroids(
                initial_sample, threshold, shard_rows / max(num_rows, 1)
            )
        ),
        math.cos(math.acos(threshold) / 2) + 1e-9,
    )
    non_core_sample = sample_non_core_vectors(vectors, cores, sample_size)[
        "vector"
    ].combine_chunks()
    sample = non_core_sample if len(non_core_sample) else initial_sample[:1]
    return build_cell_model(
        sample,
        subvector_dim,
        cores,
        num_rows / shard_rows,
        threshold,
        overlap,
        min_meeting,
    )


def build_cell_model(
    sample: pa.Array,
    subvector_dim: int,
    cores: DenseCores,
    num_shards: float,
    threshold: float,
    overlap: int,
    min_meeting: float,
) -> CellModel:
    """Build a cell model for a table that would fill `num_shards` shards without overlap.

    The overlap is increased until recall on pairs at the threshold reaches `min_meeting`. Recall
    is measured on a holdout set because the training vectors would overestimate it.
    """
    holdout_size = min(_RECALL_SAMPLE_PAIRS, len(sample) // 2)
    subvectors = [
        points
        for points in _split_subvectors(sample[holdout_size:], subvector_dim)
        if len(points)
    ]
    source_indices, neighbors = generate_threshold_neighbors(
        sample[:holdout_size], threshold
    )
    while True:
        num_centroids = math.ceil(
            math.sqrt(2 * num_shards * min(overlap, _MAX_OVERLAP))
        )
        model = CellModel(
            [k_means(points, num_centroids) for points in subvectors], cores, overlap
        )
        if (
            not len(source_indices)
            or model.share_meeting(sample.take(source_indices), neighbors)
            >= min_meeting
        ):
            return model
        overlap = math.ceil(1.25 * overlap)


def generate_threshold_neighbors(
    vectors: pa.Array, threshold: float, seed: int = 0
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of rotatable vectors and a neighbor just above `threshold` for each.

    Each vector is rotated toward another one, since real neighbors differ along the directions in
    which the data varies. A little noise provides a direction when the two are parallel.
    """
    rng = np.random.default_rng(seed)
    cosine = threshold + _NEIGHBOR_MARGIN
    source_indices, neighbors = [], []
    for indices, unit_vectors in normalize_by_dimension(vectors):
        if unit_vectors.shape[1] > 1 and cosine < 1:
            orthogonal = rng.permutation(unit_vectors) + 1e-6 * rng.normal(
                size=unit_vectors.shape
            )
            orthogonal -= (orthogonal * unit_vectors).sum(
                axis=1, keepdims=True
            ) * unit_vectors
            orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
            source_indices.extend(indices)
            neighbors.extend(
                cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
            )
    neighbor_array = to_list_array(
        sizes_to_offsets(list(map(len, neighbors))), np.concatenate([[], *neighbors])
    )
    return np.array(source_indices, np.int64), neighbor_array.cast(vectors.type)


def assign_cells(
    vectors: DataFrame,
    threshold: float,
    overlap: int,
    shard_rows: int,
    sample_values: int,
) -> DataFrame:
    """Add `cells`, `core` and `code` using a model fit on at most `sample_values` components."""
    model = fit_cell_model(vectors, threshold, overlap, shard_rows, sample_values)
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def assign_batch(batch: pa.Array) -> Columns:
        return broadcast_model.value.place(batch)

    schema = "cells ARRAY<BIGINT>, core BIGINT, code BINARY"
    return with_computed_columns(
        vectors, "vector", assign_batch, schema, _ROUTING_BATCH_BYTES
    )


def cell_shards(assignments: DataFrame, shard_rows: int) -> DataFrame:
    """Return the shard count, first shard index and cell shard total per `cell` and `core`."""
    members = project(assignments, "core", cell="explode(cells)")
    return derive(
        summarize(members, "cell", "core", shards=f"ceil(count(*) / {shard_rows})"),
        first_shard="sum(shards) OVER (PARTITION BY cell ORDER BY core) - shards",
        cell_shards="sum(shards) OVER (PARTITION BY cell)",
    )


def explode_to_shards(assignments: DataFrame, shards: DataFrame) -> DataFrame:
    """Return one row per vector and `cell`, with its `shard` and shards to compare (`meets`)."""
    shards_before = "if(first_shard > 0, sequence(0L, first_shard - 1), array())"
    end_shard = "first_shard + shards"
    shards_after = f"if({end_shard} < cell_shards, sequence({end_shard}, cell_shards - 1), array())"
    return derive(
        lookup_join(
            derive(assignments, cell="explode(cells)"), shards, ["cell", "core"]
        ),
        length="length(code)",
        shard="first_shard + pmod(xxhash64(cell, id), shards)",
        meets=f"if(core = {NO_CORE}, sequence(0L, cell_shards - 1), concat({shards_before}, {shards_after}))",
    ).drop("shards", "first_shard", "cell_shards")


def sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    """Sample up to `sample_size` vectors, prefiltering so few extra rows reach the final task."""
    candidates = vectors.filter(
        f"pmod(xxhash64(id), {max(vectors.count(), 1)}) < {2 * sample_size}"
    )
    return candidates.orderBy(xxhash64("id"), "id").limit(sample_size).toArrow()


def sample_non_core_vectors(
    vectors: DataFrame, cores: DenseCores, sample_size: int
) -> pa.Table:
    """Sample up to `sample_size` vectors outside all cores, even if such vectors are rare."""
    if not cores.centers:
        return sample_vectors(vectors, sample_size)
    broadcast_cores = vectors.sparkSession.sparkContext.broadcast(cores)

    def assign_core_ids(batch: pa.Array) -> Columns:
        return [broadcast_cores.value.numbers(batch)]

    labeled = with_computed_columns(
        vectors, "vector", assign_core_ids, "core BIGINT", _ROUTING_BATCH_BYTES
    )
    return sample_vectors(labeled.filter(f"core = {NO_CORE}").drop("core"), sample_size)


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension in double precision, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def quantize_vectors(unit_vectors: np.ndarray) -> list[bytes]:
    """Quantize each vector's direction to one signed byte per component."""
    quantized = np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    )
    return [row.tobytes() for row in quantized.astype(np.int8)]


def binary_to_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def dequantize_vectors(codes: pa.Array) -> np.ndarray:
    """Decode equal-length quantized codes into single-precision unit vectors."""
    matrix = binary_to_matrix(codes).view(np.int8).astype(np.float32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's indices and normalized vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_vectors(vectors.take(indices))


def _split_subvectors(vectors: pa.Array, subvector_dim: int) -> list[np.ndarray]:
    """Normalize vectors, zero-pad them to `2 * subvector_dim` and split them in half."""
    padded = np.zeros((len(vectors), 2 * subvector_dim), np.float32)
    for indices, unit_vectors in normalize_by_dimension(vectors):
        padded[indices, : unit_vectors.shape[1]] = unit_vectors
    return np.hsplit(padded, 2)


def _find_core_centroids(
    sample: pa.Array, threshold: float, min_fraction: float
) -> Iterator[np.ndarray]:
    """Yield the centroids of dense clusters containing more than `min_fraction` of the sample."""
    for _, unit_vectors in normalize_by_dimension(sample):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (degrees := adjacency.sum(axis=1)).max() > max(
            _MIN_CORE_SAMPLE_HITS, min_fraction * len(sample)
        ):
            in_cluster = adjacency[degrees.argmax()].copy()
            adjacency[in_cluster] = adjacency[:, in_cluster] = False
            vector_sum = unit_vectors[in_cluster].sum(axis=0)
            yield vector_sum / np.linalg.norm(vector_sum)
