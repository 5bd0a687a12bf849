"""Recall of approximate vector similarity search, measured against brute-force ground truth.

A single mean over a random sample hides misses: the sample contains no near-duplicates when they
are rare, and members of large clusters, which are easy to find, dominate the mean. Each sampled
vector with few neighbors therefore gets a probe: a synthetic neighbor at the similarity threshold
that is indexed and queried like any other vector. Recall is also measured separately per stratum.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.functions.sqltext import literals
from funnelworks.llm.batches import Columns, map_partitions
from funnelworks.llm.vector_cells import (
    NO_CORE,
    DenseCores,
    generate_threshold_neighbors,
    sample_vectors,
    sample_non_core_vectors,
    normalize_by_dimension,
)
from funnelworks.operators.frames import project, summarize
from funnelworks.sources.scratch import materialize

_BLOCK_ROWS = 512

# Minimum sample size at which small-cluster recall is reliable enough to report without probes.
_MIN_LINKED_SAMPLES = 200


class Stratum(NamedTuple):
    """Vectors of similar search difficulty. `digits` is the number of digits in the neighbor count."""

    probe: bool
    in_core: bool = False
    digits: int = 1


@dataclass(frozen=True)
class AuditSample:
    """Probe vectors (with `copies` = 0) and ground-truth neighbor counts by stratum and id."""

    probes: DataFrame
    truth: dict[Stratum, dict[int, int]]

    def recalls(self, results: DataFrame) -> dict[Stratum, float]:
        """Return the mean per-vector recall for each stratum."""
        sampled_results = results.filter(
            _id_in(vector_id for counts in self.truth.values() for vector_id in counts)
        )
        hits = dict(
            summarize(sampled_results, "id", found="sum(distinct_partners)").collect()
        )
        return {
            stratum: math.fsum(
                min(hits.get(vector_id, 0) / expected, 1)
                for vector_id, expected in true_counts.items()
            )
            / len(true_counts)
            for stratum, true_counts in self.truth.items()
        }

    def reported(self, recalls: dict[Stratum, float]) -> float | None:
        """Return the lowest stratum recall, or None if there is none.

        Probes are included only when too few vectors were sampled from small clusters.
        """
        has_enough_samples = (
            len(self.truth.get(Stratum(probe=False), ())) >= _MIN_LINKED_SAMPLES
        )
        eligible_recalls = [
            recall
            for stratum, recall in recalls.items()
            if not (stratum.probe and has_enough_samples)
        ]
        return min(eligible_recalls, default=None)

    def without_probes(self, results: DataFrame) -> DataFrame:
        """Filter the probe rows out of the search results."""
        return results.filter(f"NOT {_id_in(self.truth.get(Stratum(probe=True), ()))}")


def draw_audit_sample(
    vectors: DataFrame, cores: DenseCores, threshold: float, audit_rows: int
) -> AuditSample:
    """Sample up to `audit_rows` vectors outside the dense cores and up to as many inside them."""
    random_sample = sample_vectors(vectors, audit_rows)
    core_sample = random_sample.filter(
        cores.numbers(random_sample["vector"].combine_chunks()) != NO_CORE
    )
    non_core_sample = (
        sample_non_core_vectors(vectors, cores, audit_rows)
        if len(core_sample)
        else random_sample
    )
    # Use a separate seed so these pairs differ from those used to tune the overlap.
    source_indices, synthetic_vectors = generate_threshold_neighbors(
        non_core_sample["vector"].combine_chunks(), threshold, seed=1
    )
    schema = non_core_sample.select(["id", "vector"]).schema
    probes = pa.table(
        [_generate_unused_ids(vectors, len(source_indices)), synthetic_vectors],
        schema=schema,
    )
    queries = pa.concat_tables(
        [table.select(schema.names) for table in (non_core_sample, core_sample, probes)]
    )
    neighbor_counts = _count_true_neighbors(vectors, queries, threshold)

    def count_digits(vector_id: int) -> int:
        return len(str(neighbor_counts.get(vector_id, 0)))

    ground_truth = defaultdict(dict)
    for sample, in_core in ((non_core_sample, False), (core_sample, True)):
        for vector_id in neighbor_counts.keys() & sample["id"].to_pylist():
            ground_truth[Stratum(False, in_core, count_digits(vector_id))][
                vector_id
            ] = neighbor_counts[vector_id]
    id_pairs = zip(
        probes["id"].to_pylist(),
        non_core_sample["id"].take(source_indices).to_pylist(),
        strict=True,
    )
    keep_mask = [
        vector_id in neighbor_counts
        and count_digits(vector_id) == count_digits(source_id) == 1
        for vector_id, source_id in id_pairs
    ]
    probes = probes.filter(pa.array(keep_mask, pa.bool_()))
    for vector_id in probes["id"].to_pylist():
        ground_truth[Stratum(probe=True)][vector_id] = neighbor_counts[vector_id]
    probes_df = (
        vectors.sparkSession.createDataFrame(probes)
        if len(probes)
        else vectors.limit(0)
    )
    probes_df = project(probes_df.coalesce(1), "id", "0L AS copies", "vector")
    return AuditSample(materialize(probes_df), dict(ground_truth))


def _id_in(ids: Iterable[int]) -> str:
    return f"(id IN ({literals([*ids, None])})) IS TRUE"


def _generate_unused_ids(vectors: DataFrame, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    while True:
        start_id = int(rng.integers(2**62))
        if vectors.filter(f"id BETWEEN {start_id} AND {start_id + count}").isEmpty():
            return start_id + np.arange(count)


def _count_true_neighbors(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> dict[int, int]:
    """Count each sampled vector's neighbors by brute force, omitting vectors that have none."""
    ids = sample["id"].to_numpy()
    by_dimension = normalize_by_dimension(sample["vector"].combine_chunks())
    queries = {
        unit_vectors.shape[1]: (ids[indices], unit_vectors)
        for indices, unit_vectors in by_dimension
    }
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch[start : start + _BLOCK_ROWS]
                for indices, unit_vectors in normalize_by_dimension(block["vector"]):
                    if unit_vectors.shape[1] in broadcast_queries.value:
                        query_ids, query_vectors = broadcast_queries.value[
                            unit_vectors.shape[1]
                        ]
                        not_self = query_ids[:, None] != block["id"].to_numpy()[indices]
                        counts = (
                            not_self & (query_vectors @ unit_vectors.T >= threshold)
                        ).sum(axis=1)
                        yield query_ids[counts > 0], counts[counts > 0]

    partial_counts = map_partitions(
        vectors, count_neighbors, "id BIGINT, partners BIGINT"
    )
    return dict(summarize(partial_counts, "id", partners="sum(partners)").collect())
