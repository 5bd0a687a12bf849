"""An exact Jaccard self-join on word shingles, which returns groups instead of pairs.

Documents are compared in tiles of bounded size, each within one band of set sizes. Each tile is
prefiltered using bitmaps alone. Text is fetched only for documents that still have a candidate
match, to compute the exact intersection of sorted shingle arrays. Pairs that are already connected
are skipped, so a tile emits fewer edges than it has documents.

Tiling whole bands would be quadratic, so each band is tiled per block: the documents that share
one of their rarest shingles (prefix filtering). Similar documents always share one (Chaudhuri,
Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006), so no match
is missed.

Ids need not be unique, so `row` serves as a surrogate key, and only one row per distinct shingle
set is compared. Tile size stays bounded regardless of how many rows share an id or a text.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import identifier
from funnelworks.llm.batches import (
    Columns,
    to_list_array,
    split_by_bytes,
    map_groups,
    map_partitions,
    sizes_to_offsets,
    with_computed_columns,
)
from funnelworks.llm.groups import find_connected_components
from funnelworks.llm.joins import lookup_join
from funnelworks.llm.shingles import (
    LOWEST_BAND,
    ShingleSimilarity,
    get_size_band,
    bitmap,
    fold_bitmap,
)
from funnelworks.llm.texts import text_or_empty
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.sources.scratch import materialize

_SHINGLING_BATCH_BYTES = 1024**2

# Shingles are counted in a fixed-size table, which is shuffled in slices.
_NUM_COUNTERS = 1 << 20
_COUNTER_SLICES = 256

# Bits per shingle at a band's maximum set size. Coarse bitmaps are shuffled, so they are kept small;
# fine bitmaps are built after the texts are fetched.
_COARSE_BITMAP_BITS = 2
_FINE_BITMAP_BITS = 16

# Approximate maximum number of shingles on one side of a tile.
_CHUNK_SHINGLES = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_rows: int = 512,
) -> DataFrame:
    """Return each row's integer id, `n_shingles` and `component_id` (its group's smallest id).

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text's shingle set is
    its distinct sequences of `shingle_words` words, or the whole text if it has fewer words. Two
    documents are linked if the Jaccard similarity of their sets is at least `threshold`.

    Null and blank texts have an empty set and are never linked. Rows with a null id are unlinked
    and get a null component. Rows that share an id form one node, and all are returned, including
    duplicates. Texts are never truncated, and empty input yields no rows. Other columns are ignored.
    `chunk_rows`, the number of documents on one side of a tile, only affects work partitioning.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    similarity = ShingleSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = project(
        docs, id=f"bigint({identifier(id_column)})", text=text_or_empty(text_column)
    )
    texts = derive(texts, content="xxhash64(text)")
    signatures = materialize(
        derive(
            _compute_signatures(texts, similarity), row="monotonically_increasing_id()"
        )
    )

    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    duplicates = materialize(_find_exact_duplicates(valid_signatures))
    has_duplicate_rows = not duplicates.filter("id = original").isEmpty()
    distinct_signatures = lookup_join(
        valid_signatures, duplicates.select("row"), ["row"], "left_anti"
    )
    assignments = materialize(
        _assign_bands(
            _assign_blocks(distinct_signatures),
            valid_signatures,
            similarity,
            chunk_rows,
        )
    )
    assignments = materialize(_drop_nested_blocks(assignments))

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = materialize(
            _prefilter_by_bitmap(tiles, valid_signatures, similarity)
        )
        # Only identical rows share this join key. Salting cannot separate them, but Spark splits
        # the skewed partition.
        candidate_texts = lookup_join(
            texts, candidates, ["content", "id"], hot={}
        ).drop("content")
        return _verify_links(
            candidate_texts.distinct() if has_duplicate_rows else candidate_texts,
            similarity,
        )

    duplicate_edges = project(duplicates.filter("id <> original"), a="id", b="original")
    components = find_connected_components(
        union_by_name(duplicate_edges, find_edges(_build_diagonal_tiles(assignments)))
    )
    remaining_tiles = materialize(_build_remaining_tiles(assignments, components))
    if not remaining_tiles.isEmpty():
        known_edges = project(components, a="id", b="component")
        components = find_connected_components(
            union_by_name(known_edges, find_edges(remaining_tiles))
        )

    labeled = lookup_join(
        signatures.select("id", "n_shingles"), components, ["id"], "left"
    )
    return project(
        labeled,
        f"id AS {identifier(id_column)}",
        "n_shingles",
        component_id="coalesce(component, id)",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep documents whose id is null or the smallest in their near-duplicate group, unchanged."""
    packed = project(
        docs, doc="struct(*)", id=identifier(id_column), text=text_or_empty(text_column)
    )
    groups = find_near_duplicate_groups(packed, shingle_words, threshold, "id")
    duplicate_ids = materialize(
        groups.filter("id <> component_id").select("id").distinct()
    )
    return lookup_join(packed.drop("text"), duplicate_ids, ["id"], "left_anti").select(
        "doc.*"
    )


def _compute_signatures(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Compute each text's shingle count, fingerprint, bitmap and blocking keys (rarest shingles)."""
    tiers = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_tiers(texts, similarity)
    )

    def compute_batch_signatures(batch: pa.Array) -> Columns:
        shingle_sets = similarity.shingle_sets(batch)
        rare_keys, frequent_keys = [], []
        for shingles in shingle_sets:
            shingle_tiers = tiers.value[_counter_index(shingles)]
            prefix_indices = np.argsort(shingle_tiers, kind="stable")[
                : similarity.prefix_size(len(shingles))
            ]
            keys = shingles[prefix_indices].view(np.int64)
            num_rare = np.count_nonzero(shingle_tiers[prefix_indices] == 0)
            rare_keys.append(keys[:num_rare])
            frequent_keys.append(keys[num_rare:])
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_hexdigest, shingle_sets)),
            [
                bitmap(
                    shingle_set, _COARSE_BITMAP_BITS << get_size_band(len(shingle_set))
                ).tobytes()
                for shingle_set in shingle_sets
            ],
            *(
                to_list_array(sizes_to_offsets(list(map(len, k))), np.concatenate(k))
                for k in (rare_keys, frequent_keys)
            ),
        )

    schema = (
        "n_shingles BIGINT, fingerprint STRING, bitmap BINARY, "
        "rare_keys ARRAY<BIGINT>, frequent_keys ARRAY<BIGINT>"
    )
    return with_computed_columns(
        texts, "text", compute_batch_signatures, schema, _SHINGLING_BATCH_BYTES
    ).drop("text")


def _compute_frequency_tiers(
    texts: DataFrame, similarity: ShingleSimilarity
) -> np.ndarray:
    """Return each counter's corpus frequency tier: 0 up to the noise floor, plus 1 per doubling.

    Any shingle ordering yields the same matches. Ordering by frequency keeps boilerplate out of
    the blocking keys.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            for sub_batch in split_by_bytes(batch["text"], _SHINGLING_BATCH_BYTES):
                np.add.at(
                    counts,
                    _counter_index(np.concatenate(similarity.shingle_sets(sub_batch))),
                    1,
                )
        if counts.any():
            yield _pack_slices(dict(enumerate(counts.reshape(_COUNTER_SLICES, -1))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield _pack_slices(_sum_slices(batches))

    schema = "slice INT, counts BINARY"
    partial_counts = map_partitions(texts.select("text"), count_shingles, schema)
    totals = (
        map_partitions(partial_counts.repartition("slice"), merge_counts, schema)
        .toArrow()
        .to_batches()
    )
    counts = np.zeros((_COUNTER_SLICES, _NUM_COUNTERS // _COUNTER_SLICES))
    for slice_index, values in _sum_slices(totals).items():
        counts[slice_index] = values
    excess = counts.ravel() - np.median(counts)
    noise_floor = 16 + 8 * np.median(np.abs(excess))
    return np.ceil(np.log2(np.maximum(excess / noise_floor, 1))).astype(np.uint8)


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & _NUM_COUNTERS - 1


def _pack_slices(slices: dict[int, np.ndarray]) -> Columns:
    """Serialize each slice using the smallest unsigned type that fits its counts."""
    downcast_slices = (
        counts.astype(np.min_scalar_type(counts.max())) for counts in slices.values()
    )
    return list(slices), [counts.tobytes() for counts in downcast_slices]


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for slice_index, packed in zip(*batch.to_pydict().values(), strict=True):
            byte_width = len(packed) * _COUNTER_SLICES // _NUM_COUNTERS
            counts = np.frombuffer(packed, f"u{byte_width}").astype(np.int64)
            totals[slice_index] = totals.get(slice_index, 0) + counts
    return totals


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return all rows except one representative per shingle set.

    The representative has the set's smallest id, which is returned as `original`.
    """
    fingerprint_groups = summarize(
        signatures,
        "fingerprint",
        original="min(id)",
        chosen="min_by(row, id)",
        copies="count(*)",
    )
    duplicate_groups = materialize(
        fingerprint_groups.filter("copies > 1").drop("copies")
    )
    members = lookup_join(
        signatures.select("fingerprint", "row", "id"), duplicate_groups, ["fingerprint"]
    )
    return members.filter("row <> chosen").select("row", "id", "original")


def _assign_blocks(signatures: DataFrame) -> DataFrame:
    """Assign each `row` to its blocks. Blocking keys with the same minimum `row` form one `block`.

    Two near-duplicates share dozens of keys but are compared in a single block. Rare keys are known
    to have few documents, so a window function is safe; frequent keys are aggregated first.
    """
    rare_keys = project(signatures, "row", key="explode(rare_keys)")
    frequent_keys = materialize(
        project(signatures, "row", key="explode(frequent_keys)")
    )
    key_blocks = materialize(summarize(frequent_keys, "key", block="min(row)"))
    members = union_by_name(
        project(rare_keys, "row", block="min(row) OVER (PARTITION BY key)"),
        lookup_join(frequent_keys, key_blocks, ["key"]).drop("key"),
    ).filter("row <> block")
    return project(members, "block", row="explode(array(row, block))").distinct()


def _assign_bands(
    blocks: DataFrame,
    signatures: DataFrame,
    similarity: ShingleSimilarity,
    chunk_rows: int,
) -> DataFrame:
    """Split each block by size `band`, adding the chunk `capacity` and the number of `chunks`.

    A pair belongs to the band of its smaller set, so each document is also replicated to the lower
    bands that could contain a match.
    """

    def band_expr(size_expr: str) -> str:
        return f"greatest({LOWEST_BAND}, length(bin({size_expr} - 1)))"

    numerator, denominator = similarity.threshold.as_integer_ratio()
    min_match_size = (
        f"((n_shingles * {numerator} + {denominator - 1}) DIV {denominator})"
    )
    with_sizes = blocks.join(signatures.select("row", "id", "n_shingles"), "row")
    band_range_expr = (
        f"explode(sequence({band_expr(min_match_size)}, {band_expr('n_shingles')}))"
    )
    with_bands = materialize(derive(with_sizes, band=band_range_expr))

    band_stats = summarize(
        with_bands, "block", "band", members="count(*)", smallest="min(n_shingles)"
    )
    band_stats = derive(
        band_stats.filter(f"members > 1 AND {band_expr('smallest')} = band"),
        capacity=f"greatest(2, least({chunk_rows}, shiftright({_CHUNK_SHINGLES}L, band)))",
    )
    band_stats = derive(band_stats.drop("smallest"), chunks="ceil(members / capacity)")
    return lookup_join(with_bands, materialize(band_stats), ["block", "band"])


def _drop_nested_blocks(assignments: DataFrame) -> DataFrame:
    """Drop a block if a single other block is the largest block of all its documents.

    Each near-duplicate lacks a few of its group's keys, so a group produces many redundant blocks.
    """
    largest_block_expr = "max(struct(members, block)) OVER (PARTITION BY row, band)"
    with_largest_block = derive(assignments, home=f"({largest_block_expr}).block")
    blocks = summarize(
        with_largest_block, "block", "band", low="min(home)", high="max(home)"
    )
    nested_blocks = blocks.filter("low = high AND low <> block").select("block", "band")
    return lookup_join(
        assignments.drop("members"),
        materialize(nested_blocks),
        ["block", "band"],
        "left_anti",
    )


def _build_diagonal_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles that compare each chunk with itself, which fully covers single-chunk bands.

    Larger bands are hash-partitioned twice with different salts. The resulting chunks overlap, so
    a near-duplicate group of any size is connected at linear cost.
    """
    replicated = derive(assignments, deal="explode(sequence(1, least(chunks, 2)))")
    tile_expr = "xxhash64(block, deal, pmod(xxhash64(block, deal, row), chunks))"
    return project(replicated, "band", "row", tile=tile_expr, label="id")


def _build_remaining_tiles(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """In multi-chunk bands, tile the documents outside the largest component against all others."""
    multi_chunk_rows = lookup_join(
        assignments.filter("chunks > 1"), components, ["id"], "left"
    )
    multi_chunk_rows = derive(multi_chunk_rows, label="coalesce(component, id)")
    component_sizes = summarize(
        multi_chunk_rows, "block", "band", "label", members="count(*)"
    )
    unresolved_bands = summarize(
        component_sizes,
        "block",
        "band",
        largest="max(struct(members, label)).label",
        outsiders="sum(members) - max(members)",
    ).filter("outsiders > 0")
    unresolved_rows = derive(
        lookup_join(multi_chunk_rows, materialize(unresolved_bands), ["block", "band"]),
        strips="ceil(outsiders / capacity)",
        draw="xxhash64(row)",
    )
    column_tiles = "transform(sequence(0, strips - 1), at -> xxhash64(block, at, pmod(draw, chunks)))"
    row_tiles = "transform(sequence(0, chunks - 1), at -> xxhash64(block, pmod(draw, strips), at))"
    tile_expr = f"explode(array_union({column_tiles}, if(label = largest, array(), {row_tiles})))"
    return project(unresolved_rows, "band", "row", "label", tile=tile_expr)


def _prefilter_by_bitmap(
    tiles: DataFrame, signatures: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the members of each tile that still have a candidate match after bitmap filtering."""

    def filter_tile(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("n_shingles")
        band = tile["band"][0].as_py()
        sizes = tile["n_shingles"].to_numpy()
        bitmaps = np.array(
            [
                fold_bitmap(packed, _COARSE_BITMAP_BITS << band)
                for packed in tile["bitmap"].to_pylist()
            ]
        )
        has_candidate = np.zeros(len(tile), bool)
        for i, candidates in similarity.contenders(
            band, sizes, bitmaps, tile["label"].to_numpy()
        ):
            has_candidate[candidates] = True
            has_candidate[i] |= len(candidates) > 0
        return [
            tile[name].to_numpy()[has_candidate]
            for name in ("tile", "band", "id", "content", "label")
        ]

    members = tiles.join(
        signatures.select("row", "id", "content", "n_shingles", "bitmap"), "row"
    )
    schema = "tile BIGINT, band INT, id BIGINT, content BIGINT, label BIGINT"
    return map_groups(members.drop("row"), ["tile", "band"], filter_tile, schema)


def _verify_links(tiles: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Check exact Jaccard similarity and return a spanning forest of edges `a`, `b` per tile."""

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        band, shingle_sets = tile["band"][0].as_py(), similarity.shingle_sets(
            tile["text"]
        )
        order = sorted(
            (idx for idx, shingles in enumerate(shingle_sets) if len(shingles)),
            key=lambda idx: len(shingle_sets[idx]),
        )
        shingle_sets = [shingle_sets[idx] for idx in order]
        ids = tile["id"].to_numpy()[order]
        labels = tile["label"].to_numpy()[order]
        sizes = np.array(list(map(len, shingle_sets)), np.int64)
        bitmaps = np.array(
            [bitmap(shingles, _FINE_BITMAP_BITS << band) for shingles in shingle_sets]
        )
        a, b = [], []
        for i, candidates in similarity.contenders(band, sizes, bitmaps, labels):
            for j in candidates.tolist():
                if labels[j] != labels[i] and similarity.holds(
                    shingle_sets[i], shingle_sets[j]
                ):
                    labels[labels == labels[j]] = labels[i]
                    a.append(i)
                    b.append(j)
        return ids[a], ids[b]

    return map_groups(tiles, ["tile", "band"], verify_tile, "a BIGINT, b BIGINT")
