"""Latent semantic analysis kernels: TF-IDF passages, Gram matrix products and similarity search for benchmark items."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from broadsheet.llm.kernels.arrays import (
    sizes_to_bounds,
    lookup_hashes,
    from_binary,
    concat_ranges,
    runs,
    iter_slices,
    to_binary,
)
from broadsheet.llm.kernels.tokens import terms

# Passages are sliding windows of 2 * STRIDE terms that start every STRIDE terms.
STRIDE = 16
PASSAGES_AT_ONCE = 512
COUNT_SCHEMA = "column bigint, n_passages bigint"
# The Gram matrix equals H + H.T. Only H is stored, in sparse bands of BAND_ROWS rows.
BAND_ROWS = 64
GRAM_SCHEMA = "band bigint, cells binary, weights binary, n_passages bigint"
# Each task sums the most frequent terms' cells in a dense matrix and flushes the rest once they exceed SPARSE_CELLS.
DENSE_TERMS = 3072
SPARSE_CELLS = 1 << 20


class Passages(NamedTuple):
    """Texts encoded as vocabulary ``columns`` (0 for unknown terms), delimited by ``bounds`` and split into ``halves``.

    Passage ``i`` joins halves ``firsts[i]`` and ``firsts[i] + 1``, and starts at term ``offsets[i]`` of text
    ``owners[i]``.
    """

    columns: np.ndarray
    bounds: np.ndarray
    halves: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        return np.hstack([self.halves[self.firsts], self.halves[self.firsts + 1]])

    def text(self, number: int) -> np.ndarray:
        return self.columns[self.bounds[number] : self.bounds[number + 1]]


def extract_passages(texts: pa.Array, vocabulary: np.ndarray) -> Passages:
    """Tokenize texts into overlapping passages that cover every term. A text's last passage may be shorter."""
    tokens = terms(texts)
    columns = np.zeros(len(tokens.hashes), dtype=np.int32)
    token_indices, vocab_indices = lookup_hashes(vocabulary, tokens.hashes)
    columns[token_indices] = vocab_indices + 1
    return split_into_passages(columns, tokens.bounds)


def split_into_passages(columns: np.ndarray, bounds: np.ndarray) -> Passages:
    """Split texts that are already encoded as vocabulary columns into passages."""
    n_terms = np.diff(bounds)
    n_passages = np.maximum((n_terms - 1) // STRIDE, n_terms > 0)
    half_bounds = sizes_to_bounds(n_passages + (n_terms > 0))
    halves = np.zeros(half_bounds[-1] * STRIDE, dtype=np.int32)
    halves[concat_ranges(half_bounds[:-1] * STRIDE, n_terms)] = columns
    first_halves = concat_ranges(half_bounds[:-1], n_passages)
    text_indices = np.repeat(np.arange(len(n_terms)), n_passages)
    offsets = (first_halves - half_bounds[text_indices]) * STRIDE
    return Passages(
        columns, bounds, halves.reshape(-1, STRIDE), first_halves, text_indices, offsets
    )


def count_passages(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the passages in a partition that contain each vocabulary ``column``. Column 0 holds the total count."""
    counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows = np.sort(
                extract_passages(batch["text"][chunk], vocabulary).rows(), axis=1
            )
            counts += np.bincount(
                rows[np.diff(rows, axis=1, prepend=0) > 0], minlength=len(counts)
            )
            counts[0] += len(rows)
    yield pa.record_batch(
        {"column": np.flatnonzero(counts), "n_passages": counts[counts > 0]}
    )


def list_passages(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows = extract_passages(batch["text"][chunk], vocabulary).rows()
            yield pa.record_batch(
                {"passage": to_binary(rows, np.arange(len(rows) + 1) * 2 * STRIDE)}
            )


def gram_product(rows: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` holds the passages in ``rows`` as L2-normalized TF-IDF vectors."""
    product = np.zeros_like(basis)
    for start in range(0, len(rows), PASSAGES_AT_ONCE):
        chunk = rows[start : start + PASSAGES_AT_ONCE]
        unique_terms, columns = np.unique(chunk, return_inverse=True)
        cells = (
            columns.reshape(chunk.shape)
            + len(unique_terms) * np.arange(len(chunk))[:, None]
        )
        counts = np.bincount(
            cells.ravel(), minlength=len(chunk) * len(unique_terms)
        ).reshape(len(chunk), -1)
        vectors = unit(counts.astype(np.float32) * idf[unique_terms])
        product[unique_terms] += vectors.T @ (vectors @ basis[unique_terms])
    return product


def gram_bands(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, n_dense: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to ``A.T @ A``.

    Each row of ``A`` is the L2-normalized TF-IDF vector of a ``passage``.
    """
    terms_by_rank = np.argsort(idf, kind="stable")
    ranks = np.argsort(terms_by_rank)
    n_dense = min(n_dense, len(idf))
    dense, sparse, n_passages = np.zeros(n_dense**2), [], 0
    for batch in batches:
        n_passages += len(batch)
        rows = ranks[from_binary(batch["passage"], np.int32)[0]].reshape(-1, 2 * STRIDE)
        for term_ranks, scales in _group_by_length(
            np.sort(rows, axis=1), idf[terms_by_rank]
        ):
            i, j = np.triu_indices(len(term_ranks))
            weights = np.where(i == j, 0.5, 1.0)[:, None] * scales
            high_ranks = term_ranks[j]
            cells = (term_ranks * n_dense)[i] + high_ranks
            if term_ranks[-1].max() >= n_dense:
                is_rare = high_ranks >= n_dense
                sparse.append(
                    (
                        terms_by_rank[high_ranks[is_rare]] * len(idf)
                        + terms_by_rank[term_ranks[i][is_rare]],
                        weights[is_rare],
                    )
                )
                cells = cells[~is_rare]
                weights = weights[~is_rare]
                if (
                    sum(len(buffered_cells) for buffered_cells, _ in sparse)
                    > SPARSE_CELLS
                    or len(sparse) > 1000
                ):
                    yield from _aggregate_into_bands(sparse, idf)
                    sparse = []
            np.add.at(dense, cells.ravel(), weights.ravel())
    for start in range(0, len(dense), SPARSE_CELLS):
        cells = start + np.flatnonzero(dense[start : start + SPARSE_CELLS])
        yield from _aggregate_into_bands(
            [
                (
                    terms_by_rank[cells // n_dense] * len(idf)
                    + terms_by_rank[cells % n_dense],
                    dense[cells],
                )
            ],
            idf,
        )
    if sparse:
        yield from _aggregate_into_bands(sparse, idf)
    yield _build_band_batch(0, np.empty(0), np.empty(0), n_passages)


def sum_bands(
    parts: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Sum the partial aggregates of a single band."""
    sums = np.zeros(BAND_ROWS * n_columns)
    n_passages = 0
    for batch in parts:
        cells = from_binary(batch["cells"], np.int32)[0]
        weights = from_binary(batch["weights"], np.float32)[0]
        sums += np.bincount(cells, weights, len(sums))
        band = batch["band"][0].as_py()
        n_passages = n_passages + sum(batch["n_passages"].to_pylist())
    yield _build_band_batch(band, np.flatnonzero(sums), sums[sums != 0], n_passages)


def partial_product(
    batches: Iterator[pa.RecordBatch], shared
) -> Iterator[pa.RecordBatch]:
    """Multiply one partition's Gram matrix bands by the broadcast basis."""
    basis = shared.value
    product = np.zeros_like(basis)
    for band in (band for batch in batches for band in batch.to_pylist()):
        row_slice = slice(band["band"] * BAND_ROWS, (band["band"] + 1) * BAND_ROWS)
        band_matrix = np.zeros((len(basis[row_slice]), len(basis)), dtype=np.float32)
        band_matrix.put(
            np.frombuffer(band["cells"], np.int32),
            np.frombuffer(band["weights"], np.float32),
        )
        product[row_slice] += band_matrix @ basis
        product += band_matrix.T @ basis[row_slice]
    yield pa.record_batch({"product": [product.tobytes()]})


def _group_by_length(
    rows: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch passages by their number of in-vocabulary terms. Each row must already be sorted.

    Yield each batch's terms, one column per passage, and each passage's inverse squared TF-IDF norm.
    """
    lengths = np.count_nonzero(rows, axis=1)
    for length in np.unique(lengths[lengths > 0]):
        group = rows[lengths == length, -length:]
        for start in range(0, len(group), PASSAGES_AT_ONCE // 2):
            term_ranks = np.ascontiguousarray(
                group[start : start + PASSAGES_AT_ONCE // 2].T
            )
            positions = np.arange(length)[:, None]
            # Square each term count n by summing the first n odd numbers.
            n_earlier = positions - np.maximum.accumulate(
                positions * (np.diff(term_ranks, axis=0, prepend=0) > 0)
            )
            yield term_ranks, 1 / ((2 * n_earlier + 1) * idf[term_ranks] ** 2).sum(
                axis=0
            )


def _aggregate_into_bands(
    entries: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the weights by cell, scale them by the IDF of both terms, and split the result into bands."""
    cells, weights = map(np.concatenate, zip(*entries, strict=True))
    cells, inverse = np.unique(cells, return_inverse=True)
    weights = (
        np.bincount(inverse, weights) * idf[cells // len(idf)] * idf[cells % len(idf)]
    )
    bands, cells = np.divmod(cells, BAND_ROWS * len(idf))
    for start, end in pairwise([*runs(bands)[0], len(bands)]):
        yield _build_band_batch(bands[start], cells[start:end], weights[start:end])


def _build_band_batch(
    number: int, cells: np.ndarray, weights: np.ndarray, n_passages: int = 0
) -> pa.RecordBatch:
    packed = {
        "cells": [cells.astype(np.int32).tobytes()],
        "weights": [weights.astype(np.float32).tobytes()],
    }
    return pa.record_batch(
        {"band": [int(number)], **packed, "n_passages": [n_passages]}
    )


def embed(
    passages: Passages, term_vectors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Embed passages in batches, yielding each batch's start index and L2-normalized latent vectors."""
    for start in range(0, len(passages.firsts), PASSAGES_AT_ONCE):
        first_halves = passages.firsts[start : start + PASSAGES_AT_ONCE]
        halves = passages.halves[first_halves[0] : first_halves[-1] + 2]
        sums = term_vectors.take(halves[:, 0], axis=0)
        for position in range(1, STRIDE):
            sums += term_vectors.take(halves[:, position], axis=0)
        yield start, unit((sums[:-1] + sums[1:])[first_halves - first_halves[0]])


def find_nearest_items(
    passages: Passages,
    term_vectors: np.ndarray,
    queries: np.ndarray,
    query_items: np.ndarray,
    query_sizes: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[int, int, np.ndarray, float]]:
    """Yield the text index, item index, matching passage offsets and highest cosine of each similar text-item pair.

    The match threshold is ``min_cosine`` times the cosine expected if the passage contained an exact copy of the
    query's source text, which is ``query_sizes`` terms long.
    """
    hits = []
    n_known = np.count_nonzero(passages.rows(), axis=1)
    lower_bounds = (
        min_cosine * _estimate_exact_match_cosine(query_sizes, 2 * STRIDE)
    ).astype(np.float32)
    for batch_start, vectors in embed(passages, term_vectors):
        cosines = vectors @ queries.T
        rows, columns = np.divmod(np.flatnonzero(cosines >= lower_bounds), len(queries))
        rows, items, cosines = (
            batch_start + rows,
            query_items[columns],
            cosines[rows, columns],
        )
        is_match = cosines >= min_cosine * _estimate_exact_match_cosine(
            query_sizes[columns], n_known[rows]
        )
        hits.append((rows[is_match], items[is_match], cosines[is_match]))
    if hits:
        rows, items, cosines = map(np.concatenate, zip(*hits, strict=True))
        pair_keys = passages.owners[rows] << 32 | items
        order = np.argsort(pair_keys, kind="stable")
        for start, size in zip(*runs(pair_keys[order]), strict=True):
            group = order[start : start + size]
            yield passages.owners[rows[group[0]]], items[group[0]], passages.offsets[
                rows[group]
            ], float(cosines[group].max())


def unit(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(
            np.maximum(np.einsum("ij,ij->i", vectors, vectors), np.float32(1e-20))
        )[:, None]
    )


def _estimate_exact_match_cosine(
    item_sizes: np.ndarray, passage_sizes: np.ndarray | int
) -> np.ndarray:
    """Estimate the cosine of an exact match. Surrounding terms lower it when the item is shorter than the passage."""
    return np.sqrt(item_sizes / np.maximum(item_sizes, passage_sizes))
