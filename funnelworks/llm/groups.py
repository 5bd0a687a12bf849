"""Compute connected components over integer ids, labeling each by its smallest id.

Each iteration contracts the edges in every partition to stars, then points every node at its
grandparent (pointer jumping). Path lengths at least halve per iteration, and no task needs to hold
an entire component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelworks.llm.batches import Columns, map_partitions
from funnelworks.operators.frames import project, summarize
from funnelworks.operators.skew import salted_join
from funnelworks.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `id` to its `component`, the smallest id reachable over undirected edges `a`, `b`.

    The smallest id of each component has no row of its own. The result is materialized.
    """
    stars = _contract_to_stars(
        project(edges, id="greatest(a, b)", component="least(a, b)")
    )
    while True:
        stars = materialize(_contract_to_stars(stars.repartition("id")))
        if _has_converged(stars):
            return stars
        parents = summarize(stars, "id", above="min(component)").withColumnRenamed(
            "id", "component"
        )
        with_grandparents = salted_join(stars, parents, ["component"], "left")
        stars = project(with_grandparents, "id", component="coalesce(above, component)")


def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node over the undirected edges `a`, `b`."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if edge_arrays:
            ids, endpoints = np.unique(
                np.concatenate(edge_arrays, axis=1), return_inverse=True
            )
            root_ids = ids[find_roots(len(ids), *endpoints.reshape(2, -1))]
            yield ids[ids != root_ids], root_ids[ids != root_ids]

    return map_partitions(edges, contract_partition, "id BIGINT, component BIGINT")


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = stars.selectExpr("stack(2, id, 1, component, 0) AS (node, is_child)")
    node_degrees = summarize(
        endpoints, "node", parents="sum(is_child)", links="count(*)"
    )
    return node_degrees.filter("parents > 0 AND links > 1").count() == 0
