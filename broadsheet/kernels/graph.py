"""Connected components of the edges within a single partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given edges (``a``, ``b``), label each ``node`` with the smallest node id in its ``component``."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, (a, b) = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
