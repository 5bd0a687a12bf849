"""Connected components for graphs of any size and shape.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration removes a constant fraction of the nodes in expectation,
even on long chains, and never adds an edge. Once the graph fits in one task, it is labeled there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.operators.frames import project, summarize_by_id
from funnelworks.operators.skew import rows_per_task, salted_join
from funnelworks.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns `a` and `b`.

    An edge's endpoints must be distinct, non-null strings. Returns each `node` with its
    `component`, identified by one of the component's nodes.
    """
    max_task_edges = rows_per_task(edges.sparkSession)
    edges = materialize(edges)
    leader_mappings = []
    while edges.count() > max_task_edges:
        leader_mappings.append(
            materialize(_pick_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    labels = materialize(_label_in_single_task(edges))
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = salted_join(leaders, leader_labels, ["leader"], "left")
        labels = materialize(
            project(joined, "node", component="coalesce(component, leader)")
        )
    return labels


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbors."""
    min_endpoint = f"least(struct(xxhash64({seed}, a), a AS id), struct(xxhash64({seed}, b), b AS id))"
    candidates = project(edges, node="explode(array(a, b))", offer=min_endpoint)
    return summarize_by_id(candidates, "node", leader="min(offer).id")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = salted_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.selectExpr(f"leader AS {endpoint}", other_endpoint).distinct()
    return project(
        edges.filter("a <> b"), a="least(a, b)", b="greatest(a, b)"
    ).distinct()


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label a graph that fits in one task, using union-find with path compression."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [(batch["a"], batch["b"]) for batch in batches]
        if not pairs:
            return
        endpoints = pa.concat_arrays(
            [a for a, _ in pairs] + [b for _, b in pairs]
        ).dictionary_encode()
        a, b = np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
        )

    return edges.coalesce(1).mapInArrow(
        label_partition, "node STRING, component STRING"
    )
