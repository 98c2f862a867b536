"""Connected components of documents, with edges contracted within each task before any shuffle."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.tasks import Columns, map_batches
from shoptrail.operators.graphs import connected_components

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run ``connected_components`` on a materialized table of integer ``(source, target)`` edges.

    Each task first replaces its edges with star graphs that connect the same nodes. Long paths
    then only occur across tasks, which saves most of the iterations needed to shorten them.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(np.column_stack([batch["source"], batch["target"]]))
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(np.vstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.vstack(buffer))

    coalesced_edges = edges.coalesce(max(math.ceil(edges.count() / edges_per_task), 1))
    return connected_components(
        map_batches(coalesced_edges, contract, "source long, target long")
    )


def _contract_to_stars(edges: np.ndarray) -> Columns:
    """Link each node to the smallest node in its component, using hooking and shortcutting."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while (roots[endpoints[:, 0]] != roots[endpoints[:, 1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return {"source": nodes, "target": nodes[roots]}
