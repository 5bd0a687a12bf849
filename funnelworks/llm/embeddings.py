"""Find near-duplicate embeddings by searching a robustly pruned nearest-neighbor graph.

1. Deduplicate identical vectors and assign each remaining vector to several overlapping cluster
   cells. The overlap is chosen so that pairs at the threshold share a cell, so it grows with table
   size. Cells too large for one task are split into shards.
2. Build a graph per shard and merge each vector's adjacency lists across shards. Because cells
   overlap, the index stores only quantized codes of one byte per dimension.
3. Search the graph for each vector within each of its cells, starting from medoids. A task holds
   one tile: a shard, or two shards of one cell. A pair counts only in its first shared cell.
4. Fetch only the vectors that have candidate matches, and verify them in double precision.
   Tasks return counts and spanning edges, never the full set of pairs.
5. Audit recall against brute force, separately for cores, for each group size and for synthetic
   probes at the threshold. Retry with a wider search if any of them is below the minimum recall.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.sqltext import identifier, literal
from funnelworks.llm import pruned_graph
from funnelworks.llm.batches import Columns, to_list_array, map_groups
from funnelworks.llm.groups import find_roots, find_connected_components
from funnelworks.llm.joins import lookup_join
from funnelworks.llm.recall_audit import draw_audit_sample
from funnelworks.llm.vector_cells import (
    NO_CORE,
    binary_to_matrix,
    cell_shards,
    dequantize_vectors,
    fit_cell_model,
    explode_to_shards,
    normalize_vectors,
    assign_cells,
)
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.sources.scratch import materialize

_MAX_ATTEMPTS = 4
_VERIFY_BLOCK_ROWS = 512

# Two hashes that together identify a vector, and the key columns of a tile.
_HASHES = {"hash": "xxhash64(vector)", "recheck": "xxhash64(1, vector)"}
_TILE_KEYS = ("cell", "length", "low", "high")

# The search also expands nodes this far below the threshold, to allow for quantization error
# and to reach matches that are not adjacent in the graph.
_RANGE_MARGIN = 0.03


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building, searching and auditing the index."""

    # Minimum number of cells per vector, and the row count above which a cell is sharded.
    overlap: int = 4
    shard_rows: int = 1536
    # Edges per node in each shard, and how much closer a neighbor must be for an edge to be pruned.
    degree: int = 12
    alpha: float = 1.2
    beam: int = 8
    # Maximum number of scalar values sampled to fit the cells, which also caps the model size.
    sample_values: int = 4_000_000
    # Number of non-core vectors searched by brute force, along with their probes, to measure recall.
    audit_rows: int = 2_000
    min_recall: float = 0.95


class RecallTooLowError(RuntimeError):
    """Raised when audited recall is still below the minimum after the widest search."""


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, `n_links` and `component_id`, plus the run's `audited_recall`.

    Pairs found by the search are linked only if their cosine similarity is at least `threshold`.
    `n_links` counts a vector's direct neighbors, and `component_id` is the smallest id in its
    connected component. `audited_recall` is the lowest recall across the audit strata, including
    synthetic pairs at the threshold if the audit sampled few small groups. It is null if recall
    could not be measured.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked,
    nor are vectors of different lengths. Rows with a null id are unlinked and get a null component.
    Rows that share an id are all returned, represented by their minimum vector. Other columns are
    ignored. Empty input yields no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    if settings.min_recall > 1:
        raise ValueError("no search reaches a recall above 1")
    rows = project(
        embeddings,
        id=f"bigint({identifier(id_column)})",
        vector=identifier(vector_column),
    )
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = derive(rows, vector="CAST(vector AS ARRAY<DOUBLE>)")
    is_finite = "forall(vector, value -> abs(value) < double('inf'))"
    valid_rows = rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, value -> value <> 0)"
    )
    id_hashes = _deduplicate_vectors_by_id(valid_rows)
    dedup_aggs = {"id": "min(id)", "copies": "count(id)", "vector": "min(vector)"}
    vectors = summarize(
        union_by_name(id_hashes, project(valid_rows, "vector", **_HASHES)),
        *_HASHES,
        **dedup_aggs,
    )
    vectors = materialize(vectors.filter("copies > 0"))

    matches, recall = _search_with_recall_audit(
        vectors.select(*dedup_aggs), threshold, settings
    )

    neighbor_counts = summarize(matches, "id", partners="sum(partners)")
    representatives = project(
        vectors.join(neighbor_counts, "id", "left"),
        *_HASHES,
        original="id",
        n_links="copies - 1 + coalesce(partners, 0)",
    ).filter("n_links > 0")
    components = find_connected_components(project(matches, a="id", b="root"))
    representatives = lookup_join(
        representatives,
        components.withColumnRenamed("id", "original"),
        ["original"],
        "left",
    )
    linked = lookup_join(id_hashes, materialize(representatives), list(_HASHES))
    return project(
        rows.select("id").join(linked, "id", "left"),
        f"id AS {identifier(id_column)}",
        n_links="coalesce(n_links, 0L)",
        component_id="coalesce(component, original, id)",
        audited_recall=f"double({literal(recall)})",
    )


def _deduplicate_vectors_by_id(valid_rows: DataFrame) -> DataFrame:
    """Return each `id` with the hashes of its minimum vector.

    Vectors are shuffled only for ids that have more than one distinct vector.
    """
    min_hash_aggs = {name: f"min({sql})" for name, sql in _HASHES.items()}
    has_conflict = " OR ".join(f"min({sql}) <> max({sql})" for sql in _HASHES.values())
    id_hashes = materialize(
        summarize(valid_rows, "id", **min_hash_aggs, several=has_conflict)
    )
    unambiguous = id_hashes.filter("NOT several").drop("several")
    conflicting_ids = id_hashes.filter("several").select("id")
    if conflicting_ids.isEmpty():
        return unambiguous
    resolved = summarize(
        lookup_join(valid_rows, conflicting_ids, ["id"], "left_semi"),
        "id",
        vector="min(vector)",
    )
    return union_by_name(unambiguous, materialize(project(resolved, "id", **_HASHES)))


def _search_with_recall_audit(
    vectors: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    """Return materialized matches and their audited recall, widening the search as needed."""
    cell_params = settings.overlap, settings.shard_rows, settings.sample_values
    # Split the allowed recall loss evenly between cell assignment and the search within cells.
    model = fit_cell_model(
        vectors, threshold, *cell_params, min_meeting=(1 + settings.min_recall) / 2
    )
    settings = replace(settings, overlap=model.overlap)
    audit = draw_audit_sample(vectors, model.cores, threshold, settings.audit_rows)
    for _ in range(_MAX_ATTEMPTS):
        matches = materialize(
            _find_neighbors(union_by_name(vectors, audit.probes), threshold, settings)
        )
        recalls = audit.recalls(matches)
        recall = min(recalls.values(), default=None)
        if recall is None or recall >= settings.min_recall:
            return audit.without_probes(matches), audit.reported(recalls)
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RecallTooLowError(
        f"recall is {recall:.3f} after {_MAX_ATTEMPTS} ever wider searches"
    )


def _find_neighbors(
    vectors: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build and search the index, then add the matches within each core, which need no search.

    A vector with 0 copies is a query-only probe. It finds neighbors, but is never counted as a
    neighbor and does not connect groups.
    """
    cell_params = settings.overlap, settings.shard_rows, settings.sample_values
    assignments = materialize(
        assign_cells(vectors, threshold, *cell_params).drop("vector")
    )
    shards = materialize(cell_shards(assignments, settings.shard_rows))
    graph = _build_merged_graph(explode_to_shards(assignments, shards), settings)
    indexed = materialize(assignments.drop("copies").join(graph, "id"))
    candidates = materialize(
        _search_candidates(explode_to_shards(indexed, shards), threshold, settings)
    )

    core_members = assignments.filter(f"core <> {NO_CORE}").select(
        "core", "id", "copies"
    )
    non_probes = core_members.filter("copies > 0")
    core_stats = summarize(
        non_probes, "core", vectors="count(*)", total="sum(copies)", root="min(id)"
    )
    core_matches = project(
        lookup_join(core_members, materialize(core_stats), ["core"]),
        "id",
        "root",
        partners="total - copies",
        distinct_partners="vectors - int(copies > 0)",
    )
    return union_by_name(
        _verify_candidates(candidates, vectors, threshold), core_matches
    )


def _build_merged_graph(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build a graph per shard and merge the `neighbors` of each `id` across shards."""

    def build_shard_graph(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        unit_vectors = dequantize_vectors(shard["code"])
        offsets, targets = pruned_graph.build_pruned_edges(
            unit_vectors, settings.degree, settings.alpha
        )
        return ids, to_list_array(offsets, ids[targets])

    keys = ["cell", "length", "shard"]
    shards = members.select(*keys, "id", "code")
    adjacency_lists = map_groups(
        shards, keys, build_shard_graph, "id BIGINT, neighbors ARRAY<BIGINT>"
    )
    return summarize(
        adjacency_lists,
        "id",
        neighbors="array_distinct(flatten(collect_list(neighbors)))",
    )


def _search_candidates(
    members: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return the vectors that have a candidate match in each tile, with a bitmap of candidates.

    The bits of `candidates` correspond to the tile's returned vectors, ordered by id.
    """

    def search_tile(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("id")
        unit_vectors = dequantize_vectors(tile["code"])
        shards = tile["shard"].to_numpy()
        sources = pc.list_parent_indices(tile["neighbors"]).to_numpy()
        targets = (
            pc.index_in(tile["neighbors"].flatten(), tile["id"])
            .fill_null(-1)
            .to_numpy()
        )
        subgraph = pruned_graph.Graph(
            unit_vectors, sources[targets >= 0], targets[targets >= 0]
        )

        in_range = np.zeros((len(tile), len(tile)), bool)
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        for query_shard, target_shard in {(low, high), (high, low)}:
            query_rows = np.flatnonzero(shards == query_shard)
            target_rows = np.flatnonzero(shards == target_shard)
            if len(target_rows):
                entry_points = target_rows[
                    pruned_graph.find_medoids(unit_vectors[target_rows])
                ]
                hits = subgraph.within_range(
                    query_rows, entry_points, threshold - _RANGE_MARGIN, settings.beam
                )
                in_range[query_rows] = hits & (shards == target_shard)

        a, b = _deduplicate_pairs_across_cells(
            tile, *np.nonzero(np.triu(in_range | in_range.T, 1))
        )
        has_candidate = np.zeros(len(tile), bool)
        has_candidate[a] = has_candidate[b] = True
        output_indices = np.cumsum(has_candidate) - 1
        pair_mask = np.zeros((has_candidate.sum(), has_candidate.sum()), bool)
        pair_mask[output_indices[a], output_indices[b]] = True
        candidates = [row.tobytes() for row in np.packbits(pair_mask, axis=1)]
        return [
            *(tile[name].to_numpy()[has_candidate] for name in (*_TILE_KEYS, "id")),
            candidates,
        ]

    shard_pairs = derive(members, other="explode(meets)")
    tiles = derive(
        shard_pairs, low="least(shard, other)", high="greatest(shard, other)"
    )
    schema = (
        "cell BIGINT, length INT, low BIGINT, high BIGINT, id BIGINT, candidates BINARY"
    )
    return map_groups(
        tiles.drop("other", "meets", "core"), _TILE_KEYS, search_tile, schema
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidate pairs using exact cosine similarity.

    Return one row per tile and matched vector, with its neighbor counts including and excluding
    duplicates, and its group's `root`.
    """

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = normalize_vectors(tile["vector"])
        pair_mask = np.unpackbits(
            binary_to_matrix(tile["candidates"]), axis=1, count=len(ids)
        ).view(bool)
        for start in range(0, len(ids), _VERIFY_BLOCK_ROWS):
            block = slice(start, start + _VERIFY_BLOCK_ROWS)
            pair_mask[block] &= unit_vectors[block] @ unit_vectors.T >= threshold

        a, b = np.nonzero(pair_mask)
        sources = np.concatenate([a, b])
        targets = np.concatenate([b, a])
        distinct_counts = np.bincount(sources[copies[targets] > 0], minlength=len(ids))
        neighbor_counts = np.bincount(sources, copies[targets], len(ids)).astype(
            np.int64
        )
        non_probe_mask = (copies[a] > 0) & (copies[b] > 0)
        root_ids = ids[find_roots(len(ids), a[non_probe_mask], b[non_probe_mask])]
        return [
            column[distinct_counts > 0]
            for column in (ids, neighbor_counts, distinct_counts, root_ids)
        ]

    schema = "id BIGINT, partners BIGINT, distinct_partners BIGINT, root BIGINT"
    return map_groups(
        lookup_join(vectors, candidates, ["id"]), _TILE_KEYS, verify_tile, schema
    )


def _deduplicate_pairs_across_cells(
    tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> Columns:
    """Keep only the pairs that do not also share a lower-numbered cell."""
    cells = tile["cells"].flatten().to_numpy().reshape(len(tile), -1).T
    for lower_cells in np.where(cells < tile["cell"][0].as_py(), cells, -1):
        for other_cells in cells:
            cells_differ = lower_cells[a] != other_cells[b]
            a, b = a[cells_differ], b[cells_differ]
    return a, b
