"""Compute weighted MinHash sketches of TF-IDF shingles and verify the LSH candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.kernels.arrays import (
    sizes_to_bounds,
    groups,
    mix64,
    concat_ranges,
    hash_windows,
)
from broadsheet.llm.kernels.census import FingerprintCounts, Fingerprints
from broadsheet.llm.kernels.tokens import words

SKETCH_ARROW_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "total": pa.float64(),
        "shared_share": pa.float64(),
        "n_shared": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)
SHINGLE_BATCH_SIZE = 128
ROUNDING_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Similarity and LSH banding parameters for near-duplicate detection.

    The IDF is ``ln(N / df) / ln(N)``, rescaled to ``[idf_floor, 1]``. Without a floor, the shingles of a text copied
    thousands of times with small edits would have negligible weight compared with those edits.
    With the default bands, the false negative rate for a pair exactly at the threshold is 1 in 14,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    n_bands: int = 24
    band_rows: int = 5
    seed: int = 0


def shingles(block: pa.Table, width: int) -> Fingerprints:
    """Hash every shingle of ``width`` lowercase words. A shorter, non-blank text produces a single shingle."""
    tokens = words(pc.utf8_lower(block["text"]))
    n_words = np.diff(tokens.bounds)
    padded_bounds = sizes_to_bounds(np.maximum(n_words, width))
    padded = np.zeros(padded_bounds[-1], dtype=np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = tokens.hashes
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    keys = mix64(
        hash_windows(padded, width)[concat_ranges(padded_bounds[:-1], n_shingles)]
    )
    return Fingerprints(
        keys,
        np.repeat(np.arange(len(n_words)), n_shingles),
        detail=sizes_to_bounds(n_shingles),
    )


def sketch(
    block: pa.Table,
    prints: Fingerprints,
    census: FingerprintCounts,
    n_texts: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Return the LSH ``bands``, ``total`` weight and shared shingle weights of each possible near-duplicate text.

    Only shared shingles can overlap, so texts whose shared fraction of weight is below the threshold are skipped.
    """
    raw_idf = 1 - np.log(np.minimum(census.totals, n_texts)) / np.log(max(n_texts, 2))
    idf = similarity.idf_floor + (1 - similarity.idf_floor) * raw_idf
    is_shared = census.totals > 1
    totals, shared_totals = (
        np.bincount(prints.owners, weights, len(block))
        for weights in (idf, idf * is_shared)
    )
    seeds = mix64(
        mix64(np.arange(similarity.n_bands * similarity.band_rows)) + similarity.seed
    )
    text_ids, rows = block["text_id"].to_numpy(), []
    for text_idx in np.flatnonzero(
        (shared_totals > 0)
        & (shared_totals >= (similarity.threshold - ROUNDING_TOLERANCE) * totals)
    ):
        shingle_indices = np.arange(
            prints.detail[text_idx], prints.detail[text_idx + 1]
        )
        shingle_indices = shingle_indices[idf[shingle_indices] > 0]
        order, group_starts, group_ids = groups(prints.keys[shingle_indices])
        distinct_indices = shingle_indices[order[group_starts]]
        keys, weights = prints.keys[distinct_indices], np.bincount(
            group_ids, idf[shingle_indices]
        ).astype(np.float32)
        bands = (
            compute_weighted_minhash(keys, weights, seeds)
            .reshape(similarity.n_bands, -1)
            .sum(axis=1)
        )
        shared_mask = is_shared[distinct_indices]
        summary = (
            weights.sum(dtype=np.float64),
            shared_totals[text_idx] / totals[text_idx],
            shared_mask.sum(),
        )
        rows.append(
            (
                text_ids[text_idx],
                bands.view(np.int64),
                *summary,
                keys[shared_mask].tobytes(),
                weights[shared_mask].tobytes(),
            )
        )
    return pa.Table.from_pylist(
        [dict(zip(SKETCH_ARROW_SCHEMA.names, row, strict=True)) for row in rows],
        SKETCH_ARROW_SCHEMA,
    )


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Draw one hashed sample per seed using improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets draw the same sample with a probability equal to their weighted Jaccard similarity. Each key's
    random variables are derived from its hash: ``r`` and ``c`` are sums of two exponentials, hence Gamma(2, 1), and
    ``beta`` is the first exponential divided by ``r``, a ratio that is uniform and independent of ``r``.
    """
    seed_indices = np.arange(len(seeds))
    samples = seeds
    min_log_a = np.full(len(seeds), np.inf, dtype=np.float32)
    for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + SHINGLE_BATCH_SIZE)
        hashes = mix64(seeds[:, None] ^ keys[chunk])
        uniforms = (hashes.view(np.uint16).astype(np.float32) + 0.5) / 65536
        exponentials = -np.log(uniforms).reshape(*hashes.shape, 4)
        r = exponentials[..., 0] + exponentials[..., 1]
        c = exponentials[..., 2] + exponentials[..., 3]
        beta = exponentials[..., 0] / r
        t = np.floor(np.log(weights[chunk]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        best = (seed_indices, log_a.argmin(axis=1))
        samples = np.where(
            log_a[best] < min_log_a,
            hashes[best] + t[best].astype(np.int64).view(np.uint64),
            samples,
        )
        min_log_a = np.minimum(min_log_a, log_a[best])
    return mix64(samples)


def verified_links(
    tiles: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges ``(a, b)`` between the labels of similar ``probes`` and ``members`` in each tile."""
    for batch in tiles:
        tile_rows = zip(batch["probes"], batch["members"], strict=True)
        edges = [
            edge
            for probes, members in tile_rows
            for edge in _link_similar_texts(probes.as_py(), members.as_py(), threshold)
        ]
        a, b = np.array(edges, dtype=np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _link_similar_texts(
    probes: list[dict], members: list[dict], threshold: float
) -> Iterator[tuple[int, int]]:
    """Link texts that share an LSH band and meet the weighted Jaccard threshold, skipping pairs already connected."""
    labels, totals, sizes, bands = (
        np.array([member[name] for member in members])
        for name in ("label", "total", "n_shared", "bands")
    )
    keys = np.frombuffer(
        b"".join(member["shingles"] for member in members), dtype=np.uint64
    )
    weights = np.frombuffer(
        b"".join(member["weights"] for member in members), dtype=np.float32
    )
    order, group_starts, columns = groups(keys)
    vocabulary = keys[order[group_starts]]
    starts = sizes_to_bounds(sizes)
    parents = {}
    for probe in probes:
        label = probe["label"]
        while label in parents:
            label = parents[label]
        candidates = np.flatnonzero(
            (labels != label) & (bands == probe["bands"]).any(axis=1)
        )
        if not len(candidates):
            continue
        probe_keys = np.frombuffer(probe["shingles"], dtype=np.uint64)
        probe_weights = np.zeros(len(vocabulary), dtype=np.float32)
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, probe_keys), len(vocabulary) - 1
        )
        in_vocabulary = vocabulary[vocab_indices] == probe_keys
        probe_weights[vocab_indices[in_vocabulary]] = np.frombuffer(
            probe["weights"], dtype=np.float32
        )[in_vocabulary]
        shingle_indices = concat_ranges(starts[candidates], sizes[candidates])
        min_weights = np.minimum(
            probe_weights[columns[shingle_indices]], weights[shingle_indices]
        )
        overlap = np.add.reduceat(
            min_weights, sizes_to_bounds(sizes[candidates])[:-1], dtype=np.float64
        )
        is_similar = overlap >= (threshold - ROUNDING_TOLERANCE) * (
            probe["total"] + totals[candidates] - overlap
        )
        matched_labels = np.unique(labels[candidates[is_similar]])
        labels[np.isin(labels, matched_labels)] = label
        for matched_label in matched_labels.tolist():
            parents[matched_label] = label
            yield label, matched_label
