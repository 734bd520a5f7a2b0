"""Local and distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketflow.llm.arrays import coalesce_batches
from marketflow.operators.components import connected_components
from marketflow.session import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        endpoint_roots = roots[edges]
        np.minimum.at(roots, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run ``connected_components`` after reducing each task's edges to star graphs.

    Like a map-side combine, this leaves fewer and shorter paths for the distributed iterations.
    """

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, edges_per_task, len):
            endpoints = pa.chunked_array([*chunk[0].chunks, *chunk[1].chunks])
            nodes = endpoints.unique().sort()
            pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1).T
            yield pa.record_batch(
                [nodes, nodes.take(find_component_roots(len(nodes), pairs))],
                chunk.column_names,
            )

    materialized = materialize(edges)
    repartitioned = materialized.repartition(materialized.count() // edges_per_task + 1)
    return connected_components(
        repartitioned.mapInArrow(to_star_edges, materialized.schema)
    )
