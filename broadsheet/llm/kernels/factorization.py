"""A second-order factorization machine (Rendle, 2010) over binary hashed term features."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from broadsheet.llm.kernels.arrays import (
    sizes_to_bounds,
    read_uint64_windows,
    lookup_hashes,
    groups,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    runs,
    iter_slices,
    to_binary,
)
from broadsheet.llm.kernels.tokens import BYTE_MASKS, terms

COUNT_SCHEMA = "feature bigint, label_sum double, n_texts bigint"
# Term prefixes of these byte lengths are also features, so inflected and compound forms share weights.
STEM_BYTES = (4, 5, 6, 8)
ROW_BATCH_SIZE = 1024


class SparseBinaryMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format that is 1 at each ``(rows[i], columns[i])`` and 0 elsewhere."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> SparseBinaryMatrix:
        return self._replace(
            rows=self.columns, columns=self.rows, shape=self.shape[::-1]
        )

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        if values.ndim == 1:
            return np.bincount(self.rows, values[self.columns], self.shape[0])
        return (
            np.array([self @ column for column in values.T])
            .reshape(values.shape[1], self.shape[0])
            .T
        )


class TrainingConfig(NamedTuple):
    """Hyperparameters for mini-batch Adam, with an L1 penalty on the weights and an L2 penalty on the factors."""

    n_factors: int = 8
    n_steps: int = 1000
    batch_rows: int = 256
    learning_rate: float = 0.1
    l1: float = 1e-4
    l2: float = 3e-3
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """A model whose log odds sum the bias, the active features' weights and their factors' pairwise dot products."""

    features: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, x: SparseBinaryMatrix | np.ndarray) -> np.ndarray:
        """Compute log odds in linear time, using ``0.5 * (sum(v)**2 - sum(v**2))`` for the pairwise interactions."""
        adjusted_weights = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        return (
            self.bias
            + x @ adjusted_weights
            + 0.5 * ((x @ self.factors) ** 2).sum(axis=1)
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        logits = [
            self.log_odds(build_feature_matrix(texts[chunk], self.features))
            for chunk in iter_slices(texts)
        ]
        return pa.array(_sigmoid(np.concatenate([[], *logits])))


def build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseBinaryMatrix:
    """Build a binary document-term matrix over the sorted ``features``, with entries ordered by text."""
    pair_chunks = []
    for text_indices, hashes in _hash_terms(texts):
        matches, columns = lookup_hashes(features, hashes)
        pair_chunks.append(text_indices[matches] << 32 | columns)
    packed_pairs = np.sort(np.concatenate(pair_chunks))
    packed_pairs = packed_pairs[runs(packed_pairs)[0]]
    return SparseBinaryMatrix(
        packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, (len(texts), len(features))
    )


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies and ``label`` sums for each feature."""
    for batch in batches:
        for chunk in iter_slices(batch["text"], 8 << 20):
            labels = batch["label"][chunk].to_numpy()
            for text_indices, hashes in _hash_terms(batch["text"][chunk]):
                order, group_starts, group_ids = groups(hashes)
                packed_pairs = np.sort(group_ids << 32 | text_indices)
                packed_pairs = packed_pairs[runs(packed_pairs)[0]]
                label_sum = np.bincount(
                    packed_pairs >> 32, labels[packed_pairs & 0xFFFFFFFF]
                ).astype(float)
                features = hashes[order[group_starts]].view(np.int64)
                n_texts = np.bincount(packed_pairs >> 32)
                yield pa.record_batch(
                    {"feature": features, "label_sum": label_sum, "n_texts": n_texts}
                )


def encode(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``columns``, the packed indices of its active features."""
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows, columns, (n_rows, _) = build_feature_matrix(
                batch["text"][chunk], features
            )
            packed_columns = to_binary(
                columns.astype(np.int32),
                sizes_to_bounds(np.bincount(rows, minlength=n_rows)),
            )
            yield batch[chunk].drop_columns("text").append_column(
                "columns", packed_columns
            )


def paired_columns(
    batches: Iterator[pa.RecordBatch], shared, min_evidence: float
) -> Iterator[pa.RecordBatch]:
    """Yield each feature ``column`` and the one it interacts with most, if the pair scores at least ``min_evidence``.

    ``shared`` is a broadcast of the rows' ``(columns, bounds, residuals)``. The score statistic uses rows where both
    features occur: the squared sum of residuals divided by its variance, estimated as half their absolute sum.
    """
    columns, bounds, residuals = shared.value
    n_columns = int(columns.max()) + 1
    for batch in batches:
        positions = np.flatnonzero(np.isin(columns, batch["column"].to_numpy()))
        positions = positions[np.argsort(columns[positions], kind="stable")]
        row_indices = np.searchsorted(bounds, positions, side="right") - 1
        selected_columns = []
        for start, size in zip(*runs(columns[positions]), strict=True):
            column, (residual_sums, abs_residual_sums) = columns[
                positions[start]
            ], np.zeros((2, n_columns))
            for rows in np.array_split(
                row_indices[start : start + size], -(-size // ROW_BATCH_SIZE)
            ):
                x_transposed = _select_rows(
                    columns, bounds, rows, n_columns
                ).transposed()
                residual_sums += x_transposed @ residuals[rows]
                abs_residual_sums += x_transposed @ np.abs(residuals[rows])
            scores = 2 * residual_sums**2 / np.maximum(abs_residual_sums, 1e-12)
            scores[column] = 0
            if scores.max() >= min_evidence:
                selected_columns += [column, scores.argmax()]
        yield pa.record_batch({"column": np.array(selected_columns, dtype=np.int64)})


def train(
    features: np.ndarray,
    columns: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimise log loss on class-balanced mini-batches. If only one class is present, only the bias is set."""
    rng = np.random.default_rng(config.seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    bias = np.log(
        [(len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)], dtype=np.float32
    )
    factors = rng.normal(0, 0.01, (len(features), config.n_factors)).astype(np.float32)
    model = FactorizationMachine(
        features, bias, np.zeros(len(features), dtype=np.float32), factors
    )
    if not (len(features) and all(map(len, class_indices))):
        return model._replace(factors=0 * factors)

    learning_rates = config.learning_rate * np.array([1, 1, 0.1])
    moments = [np.zeros((2, *param.shape), dtype=np.float32) for param in model[1:]]
    for step in range(1, config.n_steps + 1):
        rows = np.concatenate(
            [rng.choice(indices, config.batch_rows // 2) for indices in class_indices]
        )
        x = _select_rows(columns, bounds, rows, len(features))
        residuals = ((_sigmoid(model.log_odds(x)) - labels[rows]) / len(rows)).astype(
            np.float32
        )
        x_transposed = x.transposed()
        weight_gradient = x_transposed @ residuals
        gradients = (
            residuals.sum(),
            weight_gradient + config.l1 * np.sign(model.weights),
            x_transposed @ (residuals[:, None] * (x @ factors))
            + (config.l2 - weight_gradient[:, None]) * factors,
        )
        lr_decay = 1 - (step - 1) / config.n_steps
        for param, gradient, (mean, mean_sq), lr in zip(
            model[1:], gradients, moments, learning_rates, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                lr
                * lr_decay
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _select_rows(
    columns: np.ndarray, bounds: np.ndarray, rows: np.ndarray, n_columns: int
) -> SparseBinaryMatrix:
    sizes = bounds[rows + 1] - bounds[rows]
    active_columns = columns[concat_ranges(bounds[rows], sizes)].astype(np.int64)
    return SparseBinaryMatrix(
        np.arange(len(rows)).repeat(sizes), active_columns, (len(rows), n_columns)
    )


def _hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens = terms(texts)
    text_indices = bounds_to_row_indices(tokens.bounds)
    sizes = tokens.ends - tokens.starts
    prefixes = read_uint64_windows(tokens.data)[tokens.starts]
    yield text_indices, tokens.hashes
    for n_bytes in STEM_BYTES:
        token_indices = np.flatnonzero(sizes >= n_bytes)
        yield text_indices[token_indices], mix64(
            prefixes[token_indices] & BYTE_MASKS[n_bytes]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
