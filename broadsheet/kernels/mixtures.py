"""Estimate per-document topic mixture weights from fixed topic-word probabilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def make_topic_share_mapper(
    iterations: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a mapper from rows of ``id`` and ``entries`` (topic_id, term, tf, boost) to a ``share`` per topic."""
    return lambda batches: (
        _estimate_topic_shares(batch, iterations) for batch in batches
    )


def _estimate_topic_shares(batch: pa.RecordBatch, iterations: int) -> pa.RecordBatch:
    doc_idx = batch["entries"].value_parent_indices().to_numpy()
    topic_ids, terms, tf, boost = batch["entries"].flatten().flatten()
    tf, boost = tf.to_numpy(), boost.to_numpy()
    first_entry, doc_topic_idx = _factorize_pairs(doc_idx, topic_ids)
    _, doc_term_idx = _factorize_pairs(doc_idx, terms)
    doc_rows = doc_idx[first_entry]

    share = np.ones(len(doc_rows))
    for _ in range(iterations):
        weights = np.maximum(share[doc_topic_idx] * boost, np.finfo(float).tiny)
        topic_counts = np.bincount(
            doc_topic_idx,
            tf * weights / np.bincount(doc_term_idx, weights)[doc_term_idx],
        )
        share = topic_counts / np.bincount(doc_rows, topic_counts)[doc_rows]
    return pa.record_batch(
        {
            "id": batch["id"].take(doc_rows),
            "topic_id": topic_ids.take(first_entry),
            "share": share,
        }
    )


def _factorize_pairs(
    doc_idx: np.ndarray, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Factorise (document, value) pairs, returning each pair's first entry index and each entry's pair index."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.unique(
        doc_idx * len(codes) + codes, return_index=True, return_inverse=True
    )[1:]
