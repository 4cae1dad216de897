"""Executor-side edge contraction for `components`. This module is pickled by value."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EDGES_PER_CHUNK = 1_000_000


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into a star forest with the same connectivity."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _contract_to_stars(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _contract_to_stars(pa.Table.from_batches(chunk))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    nodes = endpoints.unique().sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)

    node_idx = np.arange(len(nodes))
    root = node_idx.copy()
    while (root[src] != root[dst]).any():
        min_roots, max_roots = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, max_roots, min_roots)
        while (root[root] != root).any():
            root = root[root]

    leaves = np.flatnonzero(root != node_idx)
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
    )
