"""Winnowing: find every duplicate window using only a fraction of the hashes (Schleimer et al., 2003).

A window's anchor (its minimizer) is the minimum hash of its k-grams. It depends only on the window's contents, so
identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from broadsheet.llm.kernels.arrays import mix64, concat_ranges, hash_windows

WINDOW_BATCH_SIZE = 1 << 14


class AnchorRuns(NamedTuple):
    """Runs of windows: those starting in ``[starts[i], ends[i])`` are in text ``owners[i]`` with anchor ``keys[i]``."""

    keys: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_anchor_runs(
    symbols: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> AnchorRuns:
    """Group the windows of the ragged array ``symbols`` into same-anchor runs of at most ``window - anchor + 1``."""
    n_windows = max(len(symbols) - window + 1, 0)
    n_kgrams = window - anchor + 1
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_run_start = np.zeros(len(symbols) + 1, dtype=bool)
    is_run_start[bounds] = is_run_start[start_limits] = True
    run_hashes = [np.empty(0, dtype=np.uint64)]
    previous_hash = None
    for offset in range(0, n_windows, WINDOW_BATCH_SIZE):
        min_hashes = _sliding_minimum(
            hash_windows(
                symbols[offset : offset + WINDOW_BATCH_SIZE + window - 1], anchor
            ),
            n_kgrams,
        )
        batch_start_mask = is_run_start[offset : offset + len(min_hashes)]
        batch_start_mask[0] |= min_hashes[0] != previous_hash
        batch_start_mask[1:] |= min_hashes[1:] != min_hashes[:-1]
        run_hashes.append(min_hashes[batch_start_mask.nonzero()[0]])
        previous_hash = min_hashes[-1]
    starts = np.flatnonzero(is_run_start[:n_windows])
    ends = np.append(starts, n_windows)[1:]
    text_indices = np.repeat(
        np.arange(len(start_limits)), np.diff(np.searchsorted(starts, bounds))
    )

    # Drop windows that cross a text boundary, and split the arbitrarily long runs that periodic text produces.
    n_splits = np.where(
        starts < start_limits[text_indices], (ends - starts - 1) // n_kgrams + 1, 0
    )
    run_ids = np.repeat(np.arange(len(starts)), n_splits)
    starts = starts[run_ids] + n_kgrams * concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    return AnchorRuns(
        mix64(np.concatenate(run_hashes)[run_ids]),
        text_indices[run_ids],
        starts,
        np.minimum(starts + n_kgrams, ends[run_ids]),
    )


def merge_adjacent_runs(
    runs: AnchorRuns, selected: np.ndarray, labels: np.ndarray
) -> AnchorRuns:
    """Return the ``selected`` runs keyed by ``labels``, merging adjacent runs with the same text and label."""
    labels, text_indices, starts, ends = (
        values[selected] for values in (labels, *runs[1:])
    )
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (
        (starts[1:] > ends[:-1])
        | (labels[1:] != labels[:-1])
        | (text_indices[1:] != text_indices[:-1])
    )
    return AnchorRuns(
        labels[is_boundary[:-1]],
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = np.minimum(values[:-shift], values[shift:])
        span = span + shift
    return values
